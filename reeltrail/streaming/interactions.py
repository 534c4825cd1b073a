"""Live tables built from the stream of interaction events and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct
from pyspark.sql.streaming import StreamingQuery

from reeltrail.functions import times
from reeltrail.functions.columns import digest, sum_columns
from reeltrail.functions.signals import points
from reeltrail.operators.audience import SESSION_GAP
from reeltrail.operators.opinions import latest_opinions
from reeltrail.operators.scoring import (
    PAIR_KEYS,
    SCORE_SCHEMA,
    compute_preference_scores,
)
from reeltrail.operators.timelines import (
    EVENT_TIME_COLUMN,
    filter_timestamped_events,
    with_session_start,
)
from reeltrail.schemas import INTERACTION
from reeltrail.sources.database import Database
from reeltrail.storage import cached
from reeltrail.streaming.keyed_state import sessionize_stream
from reeltrail.streaming.live_table import LiveTable


class RunningScores(LiveTable):
    """Preference scores per user and movie over the full history.

    Args:
        database: If given, each batch's updated scores are also upserted into ``serving_table``.
    """

    kind = INTERACTION
    columns = SCORE_SCHEMA
    keys = PAIR_KEYS
    serving_table = "live_preference_scores"

    def __init__(
        self, spark: SparkSession, root: str, database: Database | None = None
    ) -> None:
        super().__init__(spark, root)
        self.database = database

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return compute_preference_scores(stream_df)

    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        if self.database is None:
            self.table.write(changes_df, batch_id)
            return
        # The merge is idempotent, so run it before the write that marks the batch as committed.
        with cached(changes_df):
            self.database.merge(changes_df, self.serving_table, PAIR_KEYS)
            self.table.write(changes_df, batch_id)


class LatestOpinions(LiveTable):
    """The latest like and rating per user and movie, by event time rather than arrival order."""

    kind = INTERACTION
    columns = (
        "user_id bigint, movie_id string, "
        "liked int, liked_at timestamp, rating int, rated_at timestamp"
    )
    keys = PAIR_KEYS

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return latest_opinions(stream_df)


class UserSessions(LiveTable):
    """User sessions with event counts and total points. Late events may extend or merge sessions.

    Sessions are stored and published per user and ``period``; see `sessionize_stream`. The period
    must not change during the table's lifetime. The few sessions that cross a period boundary are
    merged on read.
    """

    kind = INTERACTION
    columns = (
        "user_id bigint, period bigint, first_time timestamp, last_time timestamp, "
        "events bigint, points bigint"
    )
    keys = ("user_id", "period")
    period = times.WEEK

    def changes(self, stream_df: DataFrame) -> DataFrame:
        events_df = filter_timestamped_events(stream_df, "user_id").select(
            "user_id", EVENT_TIME_COLUMN, points().alias("points")
        )
        return sessionize_stream(events_df, SESSION_GAP, self.period)

    def read(self) -> DataFrame:
        partial_sessions_df = with_session_start(super().read(), "user_id", SESSION_GAP)
        return partial_sessions_df.groupBy("user_id", "session_start").agg(
            F.max("last_time").alias("session_end"), *sum_columns(["events", "points"])
        )


class RetryDeduplicator(LiveTable):
    """Deduplicates messages by payload, keeping the earliest message and an occurrence count.

    State stores each payload's SHA-256 digest instead of its bytes. Messages with a null or empty
    payload are excluded.
    """

    kind = INTERACTION
    columns = (
        "payload_digest binary, partition_id bigint, msg_offset bigint, broker_time timestamp, "
        "copies bigint, last_broker_time timestamp"
    )
    keys = ("payload_digest",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        payloads_df = (
            stream_df.filter(octet_length("payload") > 0)
            .groupBy(digest(col("payload")).alias("payload_digest"))
            .agg(
                F.min(struct("broker_time", "partition_id", "msg_offset")).alias(
                    "first"
                ),
                count("*").alias("copies"),
                F.max("broker_time").alias("last_broker_time"),
            )
        )
        return payloads_df.select(
            "payload_digest", "first.*", "copies", "last_broker_time"
        )

    def follow(
        self, messages_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return self.start(messages_df, trigger_interval)

    def read(self) -> DataFrame:
        return super().read().drop("payload_digest")
