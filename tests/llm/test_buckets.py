from __future__ import annotations

import random

import numpy as np
import pytest

from reeltrail.llm.buckets import build_bucket_edges
from reeltrail.llm.components import connected_components
from reeltrail.session import get_shuffle_partitions


def linked(spark, values: list[int], chunk_size: int) -> tuple[list[int], int]:
    """Connect values at most 1 apart and return their component IDs and the comparison count."""
    comparison_count = spark.sparkContext.accumulator(0)

    def make_comparator(members):
        member_values = members["value"].to_numpy()

        def is_similar(left, right):
            comparison_count.add(len(left))
            return np.abs(member_values[left] - member_values[right]) <= 1

        return is_similar

    members_df = spark.createDataFrame(
        [(7, node, value) for node, value in enumerate(values)],
        "bucket long, node long, value long",
    )
    component_ids = dict(
        connected_components(
            build_bucket_edges(members_df, make_comparator, chunk_size)
        ).collect()
    )
    return [
        component_ids.get(node, node) for node in range(len(values))
    ], comparison_count.value


def brute_force_components(values: list[int]) -> list[int]:
    run_start_by_value: dict[int, int] = {}
    for value in sorted(values):
        run_start_by_value[value] = run_start_by_value.get(value - 1, value)
    run_starts = [run_start_by_value[value] for value in values]
    return [run_starts.index(start) for start in run_starts]


@pytest.mark.parametrize("chunk_size", [8, 32, 1000], ids=["dealt", "tiled", "whole"])
def test_finds_all_sparse_edges_in_large_bucket(spark, chunk_size):
    values = random.Random(0).sample(range(400), 250) + [200] * 50
    assert linked(spark, values, chunk_size)[0] == brute_force_components(values)


def test_comparison_count_is_linear_in_duplicate_group_size(spark):
    # The value 2 matches only one member of the large group, and the value 9 matches none.
    values = [9, *[0] * 4000, 1, 2]
    components, comparison_count = linked(spark, values, chunk_size=32)
    assert components == [0] + [1] * 4002
    assert comparison_count < 6 * len(values)


def test_large_bucket_tiles_are_not_coalesced_into_one_partition(spark):
    members_df = spark.range(200).selectExpr("7L AS bucket", "id AS node")
    edges_df = build_bucket_edges(
        members_df, lambda _: lambda left, right: left < 0, chunk_size=32
    )
    assert edges_df.rdd.getNumPartitions() == get_shuffle_partitions(spark)
