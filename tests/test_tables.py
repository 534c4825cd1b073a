"""Tests for snapshots, batch tables, the serving database and the shared folder."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from reeltrail import storage
from reeltrail.joins import fits_broadcast, lookup_join
from reeltrail.session import build_object_store_settings, temporary_settings
from reeltrail.sources.batches import BatchTable
from reeltrail.sources.database import SETTINGS_PREFIX, Database
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal

SCHEMA = "id bigint, name string, score bigint"
KEY_COLUMNS = ("id", "name")
ROWS = [
    (1, "a", 1),
    (1, None, 2),
    (None, "a", None),
    (None, None, 4),
    (2**40, "별빛 '\"", 5),
]


@pytest.fixture
def rows(spark):
    return lambda *values: df_from_tuples(spark, SCHEMA, values)


def test_batch_table_returns_all_rows_from_latest_batch_per_key(spark, tmp_path, rows):
    table = BatchTable(spark, str(tmp_path / "table"), SCHEMA)
    assert table.latest(["id"]).isEmpty() and not table.has(9)
    table.write(rows(*ROWS), 9)
    table.write(rows((None, "b", 1), (None, "c", 2), (1, "d", 3)), 10)
    assert table.has(9) and table.numbers() == [9, 10]
    assert_rows_equal(
        table.latest(["id"]), [(None, "b", 1), (None, "c", 2), (1, "d", 3), ROWS[4]]
    )


def test_database_reload_preserves_table_index_and_view(database, rows):
    database.replace(rows(*ROWS), "scores", KEY_COLUMNS)
    database.create_index("scores", ["id"])
    database.create_view("shown", "scores", ["id", "name", "score"])
    for values in ([], [(-(2**63), "a", 1), (2**63 - 1, "b", 2), *ROWS]):
        database.replace(rows(*values), "scores", KEY_COLUMNS, keep_table=True)
        assert_rows_equal(database.read_view("shown", split_by="id"), values)
    assert database.indexed_columns("scores") == ["id", "key_hash"]


def test_database_replace_overwrites_existing_rows(database, rows):
    database.replace(rows((9, "gone", 9)), "scores", KEY_COLUMNS)
    database.replace(rows(*ROWS), "scores", KEY_COLUMNS)
    assert_rows_equal(database.read("scores"), ROWS)


def test_database_append_is_idempotent_per_load_id(database, rows):
    for load_id, values in (
        ("a", ROWS[:2]),
        ("it's b", ROWS[1:]),
        ("a", ROWS),
        ("it's b", ROWS),
    ):
        database.append(rows(*values), "history", KEY_COLUMNS, load_id)
    assert_rows_equal(database.read("history"), [*ROWS, ROWS[1]])


def test_database_merge_matches_null_keys_and_is_idempotent(database, rows):
    changes = [(1, None, None), (None, None, 40), (None, "A", 6), (1, "a ", 7)]
    database.merge(rows(*ROWS), "scores", KEY_COLUMNS)
    for _ in range(2):
        database.merge(rows(*changes), "scores", KEY_COLUMNS)
        assert_rows_equal(
            database.read("scores"), [ROWS[0], ROWS[2], ROWS[4], *changes]
        )


def test_duplicate_rows_from_task_retry_are_not_published(database, rows, monkeypatch):
    original_jdbc, attempts = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if not attempts:
            original_jdbc(writer, url, table, "append", properties)
        attempts.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.replace(rows(*ROWS), "scores", KEY_COLUMNS)
    assert len(attempts) == 2
    assert_rows_equal(database.read("scores"), ROWS)


def test_database_rejects_sql_injection_in_table_name(database, rows):
    with pytest.raises(ValueError, match="plain table name"):
        database.replace(rows(), "scores; DROP TABLE users", KEY_COLUMNS)


def test_database_reads_settings_from_spark_session(spark):
    assert Database.configured(spark) is None
    settings = {
        f"{SETTINGS_PREFIX}url": "jdbc:postgresql://db/x",
        f"{SETTINGS_PREFIX}user": "me",
    }
    with temporary_settings(spark, settings):
        database = Database.from_session(spark)
    assert (database.url, database.properties) == (
        "jdbc:postgresql://db/x",
        {"user": "me"},
    )


@pytest.mark.parametrize("prefix", ["", "file:", "file://", "file://localhost"])
def test_embedded_database_resolves_local_paths_and_file_uris(
    spark, tmp_path, rows, prefix
):
    database = Database.embedded(spark, f"{prefix}{tmp_path}/two words")
    database.replace(rows(*ROWS), "scores", KEY_COLUMNS)
    assert_rows_equal(database.read("scores"), ROWS)
    assert (tmp_path / "two words" / "serving").is_dir()


def test_database_accepts_explicit_jdbc_driver_class(spark, database, rows):
    database_with_driver = Database(
        spark, database.url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    )
    database_with_driver.append(rows(*ROWS), "history", KEY_COLUMNS, "first")
    assert_rows_equal(database_with_driver.read("history"), ROWS)


def test_object_store_access_key_requires_secret_key():
    # These are dummy credentials.
    assert build_object_store_settings("http://store:9000", "id", "secret") == {
        "spark.hadoop.fs.s3a.endpoint": "http://store:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.access.key": "id",
        "spark.hadoop.fs.s3a.secret.key": "secret",
    }
    with pytest.raises(ValueError, match="both"):
        build_object_store_settings("http://store:9000", "id")


def test_materialize_writes_to_shared_folder(spark, rows):
    shared_dir = storage.shared_folder(spark).removeprefix("file:")
    materialized_df = storage.materialize(rows(*ROWS))
    assert all(shared_dir in path for path in materialized_df.inputFiles())
    assert_rows_equal(materialized_df, ROWS)


@pytest.mark.parametrize(
    ("limit", "fits"), [("1MB", True), ("50", False), ("-1", False)]
)
def test_lookup_join_returns_same_rows_with_and_without_broadcast(
    spark, rows, limit, fits
):
    lookup_df = df_from_tuples(
        spark, "name string, label string", [("a", "first"), ("b", "second")]
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert fits_broadcast(lookup_df) == fits
        joined = lookup_join(rows(*ROWS), lookup_df, ["name"], "left").select(
            "score", "label"
        )
        assert_rows_equal(
            joined, [(row[2], "first" if row[1] == "a" else None) for row in ROWS]
        )
