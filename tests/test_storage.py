from __future__ import annotations

import pytest
from pyspark.sql.functions import col, raise_error

from reeltrail.storage import IterationCheckpointer, exists, materialize
from tests.comparison import assert_rows_equal


def test_checkpointer_retains_only_latest_successful_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    df = materialize(spark.range(3))
    files = [df.inputFiles()[0]]
    for _ in range(3):
        df = checkpointer.write(df.select((col("id") * 2).alias("id")))
        files.append(df.inputFiles()[0])
    assert [exists(spark, file) for file in files] == [True, False, False, True]

    with pytest.raises(Exception, match="a failed pass"):
        checkpointer.write(
            df.select(raise_error("a failed pass").cast("long").alias("id"))
        )
    assert_rows_equal(df, [(0,), (8,), (16,)])
