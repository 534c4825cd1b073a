"""Seven small input tables that cover the edge cases of every rule.

All data is synthetic, and much of it is deliberately malformed. Timestamps fall on a ten-minute
grid, give or take a microsecond, to produce ties and hit gap and window boundaries. The keys are
skewed: one user and one movie each account for a third of the rows.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from reeltrail.schemas import ACTIVITY, INTERACTION, MOVIE_CATEGORIES, EventKind
from reeltrail.sources.tables import SCHEMAS
from tests.builders import make_arrow_table, payload

EDGE_CASE_STRINGS = ["", " x ", "null", 'a,"b"', "a\\", "x\ny", "x\r\ny"]
EDGE_CASE_STRINGS += ["별빛", "🍿", "\uffee", "é", "e\u0301"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "NaN",
    "2025",
    "1741770000123",
    "2025-02-30T00:00:00",
    "2025-04-01T24:00:00",
]
INVALID_PAYLOADS = [
    None,
    b"",
    b"\xff{}",
    b"[{}]",
    b"17",
    b"null",
    b"{'a': 1}",
    b'{"a":',
    b"{}{}",
]
RUN_LABELS = [f"2025-04-{day:02d}_01-00-00" for day in (1, 2, 7, 8, 11, 12, 13, 14)]
RUN_LABELS += ["2025-04-13_05-05-21", "0 no/label:", "2025-02-30_01-00-00"]

_FIRST_DAY = datetime(2025, 3, 29, tzinfo=timezone.utc)


def write(folder: Path, tables: dict[str, list[dict]]) -> None:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )


def build(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    tables = {"offset_commits": [rng.commit() for _ in range(40)]}
    for kind, make_event in ((ACTIVITY, rng.activity), (INTERACTION, rng.interaction)):
        log = [
            {**make_event(), "run_label": rng.choice(RUN_LABELS)} for _ in range(2500)
        ]
        log += [
            {**row, "run_label": rng.choice(RUN_LABELS)} for row in log[:100]
        ] + log[50:250]
        log.append({"run_label": RUN_LABELS[0]})
        tables[f"{kind.name}_log"] = log
        files = [rng.file(kind, make_event, file_index) for file_index in range(40)]
        files += [
            {**file, "file_name": f"copy of {file['file_name']}"} for file in files[:6]
        ]
        tables[f"{kind.name}_files"] = files
        tables[f"{kind.name}_topic"] = rng.topic(kind, make_event)
    return tables


class _RandomDataGenerator(random.Random):
    def pick(self, common_values: list, edge_cases: list = EDGE_CASE_STRINGS):
        """Return a common value, skewed toward the first, or occasionally an edge case or null."""
        draw = self.random()
        if draw < 0.08:
            return self.choice([None, None, *edge_cases])
        return common_values[0] if draw < 0.4 else self.choice(common_values)

    def instant(self) -> datetime:
        day = self.choice([0, 0, 1, 2, 3, 4, 7, 8, 9, 9, 10, 15, 16, 28, 29])
        steps = self.choice([0, 24, 96, 138]) + self.randrange(8)
        jitter = self.choice([0, 0, 0, 1, -1, 90_000_000])
        return _FIRST_DAY + timedelta(days=day, minutes=10 * steps, microseconds=jitter)

    def time_text(self) -> str | None:
        timestamp = self.instant()
        variants = [
            timestamp.replace(tzinfo=None).isoformat(),
            timestamp.astimezone(timezone(timedelta(hours=9))).isoformat(),
            timestamp.astimezone(timezone(-timedelta(hours=3, minutes=30))).isoformat(
                " "
            ),
            timestamp.strftime(" %Y-%m-%dT%H:%M:%S.%f999Z "),
        ]
        return self.pick(
            variants,
            [
                *INVALID_TIMESTAMPS,
                timestamp.date().isoformat(),
                "1969-12-31T23:59:59.5",
            ],
        )

    def activity(self) -> dict:
        return {
            "user_id": self.pick([f"v{i}" for i in range(25)]),
            "movie_id": self.pick([f"m{i}" for i in range(4)]),
            "timestamp": self.time_text(),
            "event_type": self.pick(
                [
                    "ad_click",
                    "play_start",
                    "play_start",
                    "play_complete",
                    "movie_click",
                ],
                ["AD_CLICK", "play_start "],
            ),
            "page": self.pick(["main", "campaign", "movie_detail"]),
            "movie_category": self.pick(["action", "comedy", "drama"]),
            "utm_source": self.pick(["search", "video", "won", "start", None]),
            "utm_medium": self.pick(["social", "cpc", None]),
            "utm_campaign": self.pick(["spring", "launch", "Spring", None]),
            "utm_content": self.pick(["poster", "trailer"]),
        }

    def interaction(self) -> dict:
        flag_values = [0, 1, 1, None]
        return {
            "user_id": self.pick(list(range(100, 190)), [0, -1, 2**40, 2**63 - 1]),
            "movie_id": self.pick([f"M{i}" for i in range(45)]),
            "timestamp": self.time_text(),
            "event_type": self.pick(
                ["movie_click", "like_click", "rating_submit", "review_submit"],
                ["MOVIE_CLICK", "like_click "],
            ),
            "movie_category": self.pick(list(MOVIE_CATEGORIES)),
            "page": self.pick(["main", "movie_detail"]),
            "rating": self.pick([None, 0, 1, 2, 3, 4, 5], [-1, 9, 2**31 - 1]),
            "review": self.pick(flag_values, [2, -1]),
            "liked": self.pick(flag_values, [2, -1]),
        }

    def file(self, kind: EventKind, make_event, file_index: int) -> dict:
        columns = kind.columns
        swapped_header = [*columns[:4], columns[5], columns[4], *columns[6:]]
        drifted_headers = [
            swapped_header,
            columns[:-1],
            ["extra", *columns, "page"],
            [" x", *columns[1:]],
        ]
        header = self.choice([columns] * 6 + drifted_headers)
        buffer = io.StringIO()
        writer = csv.writer(buffer)
        writer.writerow(header)
        for _ in range(self.choice([0, 3, 20])):
            event = make_event()
            if file_index % 4 == 0:
                event["rating"] = self.choice([1, "4.5", "five", 2**40])
            row = [event.get(name, "more") for name in header]
            writer.writerow(self.pick([row], [row[:3], [*row, "surplus"], []]) or [])
        suffix = self.pick(["csv"], ["csv.tmp", "CSV"])
        name = f"2025-04-{19 + file_index % 3}_01-00-00_{file_index}.{suffix}"
        body = (
            self.pick([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")], ["\r\n"])
            or ""
        )
        return {"file_name": name, "modified_at": self.instant(), "body": body}

    def topic(self, kind: EventKind, make_event) -> list[dict]:
        payloads = [self.message(kind, make_event()) for _ in range(300)]
        payloads += [*payloads[:20], *payloads[:5], *INVALID_PAYLOADS, b"{}", b" {} "]
        self.shuffle(payloads)
        return [
            {
                "partition_id": self.choice([0, 0, 1, 2]),
                "msg_offset": 2**33 + 3 * index,
                "broker_time": self.instant() + timedelta(minutes=self.choice([0, 5])),
                "payload": value,
            }
            for index, value in enumerate(payloads)
        ]

    def message(self, kind: EventKind, event: dict) -> bytes:
        if kind.sparse and self.random() < 0.8:
            event = {key: value for key, value in event.items() if value is not None}
        mutations = [
            {"movie_id": 420},
            {"page": True},
            {"device": {"page": "home", "size": [1, 2]}},
            {"Event_Type": None},
            {"rating": 4.0},
            {"rating": "4"},
            {"liked": True},
            {"review": 2**31},
            {"user_id": 2**63},
        ]
        if self.random() < 0.25:
            event.update(self.choice(mutations))
        if self.random() < 0.05:
            event.pop("page", None)
        return payload(json.dumps(event, ensure_ascii=self.random() < 0.5))

    def commit(self) -> dict:
        return {
            "group_id": self.choice(["landing", "landing", "audit", "Landing"]),
            "topic": self.choice(["activity", "activity", "interaction", "other"]),
            "partition_id": self.choice([0, 1, 7]),
            "next_offset": 2**33 + self.randrange(1100),
            "committed_at": _FIRST_DAY + timedelta(hours=self.randrange(3)),
        }
