"""JDBC serving tables, backed by PostgreSQL or Spark's embedded Derby.

Executors write to a staging table in parallel, and a single transaction then publishes it. Readers
never see a partially written table, and every write is safe to retry after an interruption.

Every table has an extra indexed column, ``key_hash``. It partitions reads evenly regardless of
the key distribution, and lets a merge look up rows even when their keys are null.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, xxhash64
from pyspark.sql.types import StringType, StructField

from reeltrail.session import is_local
from reeltrail.storage import cached, child, create_scratch_folder

SETTINGS_PREFIX = "spark.reeltrail.jdbc."
KEY_HASH_COLUMN = "key_hash"

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)
_MAX_STAGING_ATTEMPTS = 3

# Tuned for bulk loads: table-level locks serialize writers, and the log is flushed in large chunks.
_DERBY_SETTINGS = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "3600",
    "derby.storage.logBufferSize": "1000000",
    "derby.storage.logSwitchInterval": "16000000",
    "derby.storage.checkpointInterval": "128000000",
    "derby.storage.pageCacheSize": "4000",
}


def generate_unique_name(prefix: str) -> str:
    """Generate a table, index or view name that is unique across runs."""
    return f"{_validate_table_name(prefix)}_{uuid.uuid4().hex[:10]}"


class Database:
    """A JDBC client for bulk table reads and writes.

    Args:
        properties: JDBC connection properties, such as ``user`` and ``password``. For a driver
            loaded through ``spark.jars``, set ``driver`` to its class name.
        connections: Maximum number of concurrent connections per read or write.
        batch_size: Number of rows per round trip between Spark and the database.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        batch_size: int = 10_000,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.batch_size = batch_size
        if "driver" in self.properties:
            # Spark's JDBC source also registers the driver, but a transaction may run first.
            jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.properties["driver"])

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> Database | None:
        """Return the database at ``url`` (default: ``spark.reeltrail.jdbc.url``), or None if unset.

        The other ``spark.reeltrail.jdbc.*`` settings become connection properties, which keeps
        passwords off the command line.
        """
        properties = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        configured_url = properties.pop("url", None)
        url = url or configured_url
        return cls(spark, url, properties) if url else None

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the `configured` database, falling back to a new embedded one in local mode."""
        database = cls.configured(spark)
        if database is None and not is_local(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        return database or cls.embedded(spark, create_scratch_folder(spark, "database"))

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Database:
        """Return an embedded Derby database in a local folder, visible only to this process."""
        # Derby interprets a path that starts with two slashes as a server address.
        folder = re.sub(r"^file:(//[^/]*)?", "", folder)
        settings = {
            **_DERBY_SETTINGS,
            "derby.stream.error.file": child(folder, "derby.log"),
        }
        for key, value in settings.items():
            spark._jvm.System.setProperty(key, value)
        return cls(spark, f"jdbc:derby:{child(folder, 'serving')};create=true")

    def read(self, table: str) -> DataFrame:
        return self._read(table, KEY_HASH_COLUMN, 0, 2**62).drop(KEY_HASH_COLUMN)

    def read_view(self, view: str, split_by: str) -> DataFrame:
        """Read a view in parallel, partitioned into equal ranges of an indexed integer column."""
        with self._transaction() as txn:
            lower_bound, upper_bound = (
                txn.number(
                    f"SELECT {agg_func}({_quote_identifier(split_by)}) FROM {_validate_table_name(view)}"
                )
                for agg_func in ("MIN", "MAX")
            )
        # Clamp the bounds to avoid overflow when Spark subtracts them. No rows are lost, because
        # the first and last partitions are unbounded.
        return self._read(
            view,
            split_by,
            max(lower_bound, -(2**61)),
            min(max(upper_bound, lower_bound), 2**61),
        )

    def create_index(self, table: str, columns: Sequence[str]) -> None:
        with self._transaction() as txn:
            txn.create_index(_validate_table_name(table), columns)

    def indexed_columns(self, table: str) -> list[str]:
        with self._transaction() as txn:
            return sorted(txn.indexed_columns(table))

    def create_view(self, view: str, table: str, columns: Sequence[str]) -> None:
        column_list = ", ".join(map(_quote_identifier, columns))
        with self._transaction() as txn:
            txn.execute(
                f"CREATE VIEW {_validate_table_name(view)} AS SELECT {column_list} FROM {_validate_table_name(table)}"
            )

    def replace(
        self, df: DataFrame, table: str, keys: Sequence[str], keep_table: bool = False
    ) -> None:
        """Overwrite ``table`` with ``df``, creating the table if it does not exist.

        Args:
            keep_table: Truncate and reload the table, preserving its grants, indexes and views.
                Otherwise, swap in a new table, which is faster and allows schema changes.
        """
        with self._staged(df, table, keys) as staging_table, self._transaction() as txn:
            if not txn.has_table(table):
                txn.put_in_place(staging_table, table)
            elif keep_table:
                txn.execute(f"TRUNCATE TABLE {table}")
                txn.copy(staging_table, table, [*df.columns, KEY_HASH_COLUMN])
            else:
                txn.execute(f"DROP TABLE {table}")
                txn.put_in_place(staging_table, table)

    def append(
        self, df: DataFrame, table: str, keys: Sequence[str], load_name: str
    ) -> None:
        """Append ``df`` to ``table`` at most once per ``load_name``, creating it if needed."""
        load_history_table = f"{_validate_table_name(table)}_loads"
        with self._transaction() as txn:
            if not txn.has_table(load_history_table):
                txn.execute(
                    f"CREATE TABLE {load_history_table} (load_name VARCHAR(255) PRIMARY KEY)"
                )
            if txn.number(
                f"SELECT COUNT(*) FROM {load_history_table} WHERE load_name = ?",
                load_name,
            ):
                return
        with self._staged(df, table, keys) as staging_table, self._transaction() as txn:
            txn.execute(f"INSERT INTO {load_history_table} VALUES (?)", load_name)
            if txn.has_table(table):
                txn.copy(staging_table, table, [*df.columns, KEY_HASH_COLUMN])
            else:
                txn.put_in_place(staging_table, table)

    def merge(self, changes_df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Upsert ``changes_df`` into ``table``, matching rows on ``keys``."""
        with self._staged(
            changes_df, table, keys
        ) as staging_table, self._transaction() as txn:
            if txn.has_table(table):
                txn.execute(
                    _build_merge_statement(
                        table, staging_table, changes_df.schema.fields, keys
                    )
                )
            else:
                txn.put_in_place(staging_table, table)

    def _read(
        self, table: str, column: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        return self.spark.read.jdbc(
            self.url,
            _validate_table_name(table),
            column=column,
            lowerBound=min(lower_bound, upper_bound),
            upperBound=upper_bound,
            numPartitions=self.connections,
            properties={**self.properties, "fetchsize": str(self.batch_size)},
        )

    @contextmanager
    def _staged(self, df: DataFrame, table: str, keys: Sequence[str]) -> Iterator[str]:
        """Stage ``df`` in a new table and yield its name. Drop the table on exit unless renamed."""
        staging_table = generate_unique_name(f"{table}_new")
        hashed_df = df.withColumn(
            KEY_HASH_COLUMN, shiftrightunsigned(xxhash64(*keys), 2)
        )
        try:
            self._fill(hashed_df, staging_table)
            yield staging_table
        finally:
            with self._transaction() as txn:
                if txn.has_table(staging_table):
                    txn.execute(f"DROP TABLE {staging_table}")

    def _fill(self, df: DataFrame, staging_table: str) -> None:
        """Write each row to the staging table exactly once, retrying on a row count mismatch."""
        options = {
            **self.properties,
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_size),
        }
        with cached(df):
            expected_count = df.count()
            # A task that fails right after committing is retried and writes duplicate rows.
            for _ in range(_MAX_STAGING_ATTEMPTS):
                df.write.jdbc(self.url, staging_table, "overwrite", options)
                with self._transaction() as txn:
                    if (
                        txn.number(f"SELECT COUNT(*) FROM {staging_table}")
                        == expected_count
                    ):
                        return
        raise RuntimeError(
            f"{staging_table} did not end up with the {expected_count} rows written to it"
        )

    @contextmanager
    def _transaction(self) -> Iterator[_Transaction]:
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield _Transaction(connection, derby=self.url.startswith("jdbc:derby:"))
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class _Transaction:
    """A JDBC transaction for statements that Spark's JDBC writer does not support."""

    def __init__(self, connection, derby: bool) -> None:
        self._connection, self._derby = connection, derby

    def execute(self, sql: str, *parameters: str) -> None:
        with self._prepared(sql, parameters) as statement:
            statement.execute()

    def number(self, sql: str, *parameters: str) -> int:
        with self._prepared(sql, parameters) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            return result_set.getLong(1)

    def create_index(self, table: str, columns: Sequence[str]) -> None:
        column_list = ", ".join(map(_quote_identifier, columns))
        self.execute(
            f"CREATE INDEX {generate_unique_name('by_key')} ON {table} ({column_list})"
        )

    def put_in_place(self, staging_table: str, table: str) -> None:
        self.create_index(staging_table, [KEY_HASH_COLUMN])
        template = (
            "RENAME TABLE {} TO {}" if self._derby else "ALTER TABLE {} RENAME TO {}"
        )
        self.execute(template.format(staging_table, table))

    def copy(self, staging_table: str, table: str, columns: Sequence[str]) -> None:
        column_list = ", ".join(map(_quote_identifier, columns))
        self.execute(
            f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
        )

    def has_table(self, table: str) -> bool:
        name = self._stored_name(table)
        result_set = self._connection.getMetaData().getTables(
            None, self._schema(), name, None
        )
        return name in _fetch_column(result_set, "TABLE_NAME")

    def indexed_columns(self, table: str) -> list[str]:
        metadata = self._connection.getMetaData()
        result_set = metadata.getIndexInfo(
            None, self._schema(), self._stored_name(table), False, True
        )
        return _fetch_column(result_set, "COLUMN_NAME")

    def _schema(self) -> str:
        return self._connection.getSchema()

    def _stored_name(self, table: str) -> str:
        return table.upper() if self._derby else table.lower()

    @contextmanager
    def _prepared(self, sql: str, parameters: Sequence[str]):
        statement = self._connection.prepareStatement(sql)
        try:
            for position, value in enumerate(parameters, start=1):
                statement.setString(position, value)
            yield statement
        finally:
            statement.close()


def _build_merge_statement(
    table: str, staging_table: str, fields: Sequence[StructField], keys: Sequence[str]
) -> str:
    match_conditions = [
        f"t.{_quote_identifier(KEY_HASH_COLUMN)} = s.{_quote_identifier(KEY_HASH_COLUMN)}"
    ]
    match_conditions += [
        _null_safe_equal(field) for field in fields if field.name in keys
    ]
    update_columns = [
        _quote_identifier(field.name) for field in fields if field.name not in keys
    ]
    insert_columns = [
        _quote_identifier(name)
        for name in [*(field.name for field in fields), KEY_HASH_COLUMN]
    ]
    return (
        f"MERGE INTO {table} t USING {staging_table} s ON {' AND '.join(match_conditions)} "
        f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{name} = s.{name}' for name in update_columns)} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(insert_columns)}) "
        f"VALUES ({', '.join(f's.{name}' for name in insert_columns)})"
    )


def _null_safe_equal(field: StructField) -> str:
    target = f"t.{_quote_identifier(field.name)}"
    source = f"s.{_quote_identifier(field.name)}"
    # Spark stores strings in Derby as CLOBs, which must be cast before they can be compared.
    template = "CAST({} AS VARCHAR(32672))" if field.dataType == StringType() else "{}"
    return f"({template.format(target)} = {template.format(source)} OR {target} IS NULL AND {source} IS NULL)"


def _fetch_column(result_set, column_name: str) -> list[str]:
    values = []
    while result_set.next():
        values.append(result_set.getString(column_name))
    result_set.close()
    return values


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"{table!r} is not a plain table name")
    return table
