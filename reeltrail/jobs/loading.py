"""Load CSV files with an unknown schema into a typed table and profile its columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct, unix_micros, when
from pyspark.sql.types import NumericType, StructField, TimestampType

from reeltrail.functions.columns import null_as_false
from reeltrail.operators import csv_files
from reeltrail.sources.landed_files import LandedFiles
from reeltrail.storage import child, materialize, create_empty_df

PROFILE_SCHEMA = (
    "position int, column_name string, stored_type string, "
    "row_count bigint, null_count bigint, distinct_values bigint, value_sum double"
)


def load_with_inferred_schema(files: LandedFiles, output_path: str) -> DataFrame:
    """Overwrite the Parquet table ``records`` under ``output_path`` and return its column profile.

    Columns come from the files' most common header, each with the narrowest type that fits all of
    its values. Files with a different or missing header are listed in the ``set_aside`` table.
    """
    spark = files.spark
    records_path = child(output_path, "records")
    headers_df = files.headers()
    header = csv_files.usual_header(headers_df)
    mismatched_df = headers_df.filter(~null_as_false(col("header") == lit(header)))
    mismatched_df.hint("rebalance").write.mode("overwrite").parquet(
        child(output_path, "set_aside")
    )
    if header is None:
        return create_empty_df(spark, PROFILE_SCHEMA)
    raw_df = materialize(files.cells_under(header))
    records_df = csv_files.with_inferred_types(raw_df, header)
    records_df.write.mode("overwrite").parquet(records_path)
    return profile_columns(
        spark.read.schema(records_df.schema).parquet(records_path), header
    )


def profile_columns(df: DataFrame, column_names: list[str]) -> DataFrame:
    """Return one `PROFILE_SCHEMA` row per column of ``df``, labeled with ``column_names``."""
    fields = df.schema.fields
    values_df = df.select(
        posexplode(array(*map(_to_profile_value, fields))).alias("place", "value")
    )
    value_counts_df = values_df.groupBy("place", "value").count()
    numeric_value = col("value.number")
    count = col("count")
    stats_df = value_counts_df.groupBy("place").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(col("value.text").isNull(), count)).alias("null_count"),
        F.count("value.text").alias("distinct_values"),
        F.sum(numeric_value * count).alias("value_sum"),
    )
    schema_rows = [
        (i, i + 1, column_names[i], field.dataType.simpleString())
        for i, field in enumerate(fields)
    ]
    columns_df = df.sparkSession.createDataFrame(
        schema_rows, "place int, position int, column_name string, stored_type string"
    )
    profile_df = columns_df.join(stats_df, "place", "left").drop("place")
    return profile_df.fillna(0, ["row_count", "null_count", "distinct_values"])


def _to_profile_value(field: StructField) -> Column:
    """Encode a value as a struct of ``text``, which is unique within its type, and ``number``."""
    value = col(f"`{field.name}`")
    numeric_value = lit(None)
    if isinstance(field.dataType, NumericType):
        # Adding zero normalizes -0.0 to 0.0.
        value = numeric_value = value + 0
    elif isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    return struct(
        value.cast("string").alias("text"), numeric_value.cast("double").alias("number")
    )
