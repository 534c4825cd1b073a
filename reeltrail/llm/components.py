"""Distributed connected components over an edge list, without collecting the graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from reeltrail.llm.frames import salted_join
from reeltrail.llm.tasks import register_pickle_by_value
from reeltrail.storage import IterationCheckpointer, materialize

register_pickle_by_value(__name__)

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 500_000


class UnionFind:
    """Vectorised union-find over an array of ids. The root of each set is its smallest id."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.places = np.unique(ids, return_inverse=True)
        self.roots = np.arange(len(self.ids))

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of indices into the input ``ids`` is in different sets."""
        return self.roots[self.places[left]] != self.roots[self.places[right]]

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disconnected := self.apart(left, right)).any():
            left = left[disconnected]
            right = right[disconnected]
            left_roots = self.roots[self.places[left]]
            right_roots = self.roots[self.places[right]]
            np.minimum.at(
                self.roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root id to its root, so always fewer edges than ids."""
        is_child = self.roots != np.arange(len(self.ids))
        return pa.record_batch(
            {"node": self.ids[is_child], "parent": self.ids[self.roots[is_child]]}
        )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``parent``, the smallest id in its component.

    Each iteration contracts partitions of ``links_per_task`` edges into stars, then repoints every
    edge to the smallest id known for its endpoints. Path lengths at least halve, so the number of
    iterations is logarithmic. Each is checkpointed to shared storage, replacing the previous one.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.write(edges)
    while num_edges := edges.count():
        num_partitions = math.ceil(num_edges / links_per_task)
        stars = checkpointer.write(
            edges.repartition(num_partitions).mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(stars):
            return stars
        edges = checkpointer.write(_compress_paths(stars))
    return edges


def assign_component_ids(
    df: DataFrame, key: str, representatives: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add a ``component_id`` column to ``df``, a materialized DataFrame with a ``doc_id``.

    ``representatives`` has one row per ``key``, with that key's smallest id as ``node``, and
    ``edges`` connects those nodes. A row with a null id has no node and inherits the component of
    the other rows with its key.
    """
    labels = representatives.join(connected_components(edges), "node", "left").select(
        key, coalesce("parent", "node").alias("component_id")
    )
    return salted_join(df, labels, [key], salt_by="doc_id", how="left")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        union_find = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
        )
        union_find.join(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
        yield union_find.links()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        inline(
            array(
                struct(col("node").alias("id"), lit(1).alias("up")),
                struct(col("parent").alias("id"), lit(0).alias("up")),
            )
        )
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("up") + 1 - F.min("up")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    min_parents = materialize(
        edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    )
    grandparents = min_parents.toDF("parent", "above")
    # Salt the skewed parent key: a node has at most one edge per task, but any number of children.
    joined_df = salted_join(
        edges, grandparents, ["parent"], salt_by="node", how="left"
    ).join(min_parents, "node")
    src = when(col("parent") == col("lowest"), col("node")).otherwise(col("lowest"))
    dst = coalesce("above", "parent")
    new_edges = joined_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    return new_edges.filter(col("node") != col("parent")).distinct()
