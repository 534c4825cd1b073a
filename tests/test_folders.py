"""Test listing, scanning, loading and aggregating externally written folders, using synthetic files."""

from __future__ import annotations

import csv
import io
import os
import tracemalloc

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import substring_index

from reeltrail.jobs import loading
from reeltrail.jobs.erasure import erase_users
from reeltrail.jobs.folder_load import IncrementalFolderLoader
from reeltrail.operators.scoring import compute_preference_scores
from reeltrail.schemas import INTERACTION
from reeltrail.sources.tables import read_table
from tests.comparison import assert_rows_equal

HEADER = ",".join(INTERACTION.columns)
CSV_BYTES = st.text(alphabet='a1 ,,""\\\r\n\xff', max_size=60).map(
    lambda s: s.encode("latin-1")
)


def clicks(*users) -> str:
    return "".join(
        [f"{HEADER}\r\n", *(f"{user},M,,movie_click,,,,,\r\n" for user in users)]
    )


def write_files(folder, bodies: dict[str, str]) -> str:
    for name, body in bodies.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(body.encode())
    return str(folder)


def names(files_df):
    return files_df.withColumn("path", substring_index("path", "/", -1))


def parse_reference_rows(body: bytes) -> list[list[bytes]]:
    csv.field_size_limit(2**31 - 1)
    rows = csv.reader(io.StringIO(body.decode("latin-1"), newline=""))
    return [[cell.encode("latin-1") for cell in row] for row in rows if row]


class ShortReadStream(io.BytesIO):
    """A stream that returns one byte per read to exercise every possible chunk boundary."""

    def read(self, size):
        return super().read(1)


def test_each_file_is_loaded_exactly_once_after_ledger_write_failure(
    spark, tmp_path, monkeypatch
):
    loader = IncrementalFolderLoader(spark, str(tmp_path / "load"), INTERACTION)
    folders = {"one": str(tmp_path / "one"), "two": str(tmp_path / "two")}
    assert loader.run(folders) == 0
    write_files(
        tmp_path / "one",
        {"_a": clicks(1, 1), "b": "", "c": "user_id\r\n9", "d": clicks()},
    )
    assert loader.run(folders) == 4

    write_files(tmp_path / "two", {"_a": clicks(2)})
    with monkeypatch.context() as patch:
        patch.setattr(loader._ledger, "write", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loader.run(folders)
    assert loader.records().count() == 2
    write_files(tmp_path / "two", {"deep/_a": clicks(3)})
    assert (loader.run(folders), loader.run(folders)) == (2, 0)

    skipped_files = [("b", "empty"), ("c", "wrong_header"), ("d", "header_only")]
    records = [
        ("one", "_a", 1),
        ("one", "_a", 1),
        ("two", "_a", 2),
        ("two", "deep/_a", 3),
    ]
    assert_rows_equal(
        loader.contents().select("folder", "file_name", "user_id", "status"),
        [
            *((*row, "loaded") for row in records),
            *(("one", name, None, status) for name, status in skipped_files),
        ],
    )
    assert spark.read.parquet(str(tmp_path / "load" / "records")).count() == len(
        records
    )
    assert (
        loader.ledger().filter("size_bytes = 0 AND modified_at IS NOT NULL").count()
        == 1
    )
