"""Hard negative mining for contrastive training, using Fagin's threshold algorithm.

Rows are hash-partitioned into shards and anchors into blocks. Each task searches one shard for one
block, sorting the shard once per dimension. For each anchor, it scans each sorted list in the
direction given by the sign of the anchor's component and computes the full score of every row it
sees. The values at the current depth give an upper bound on the score of all unseen rows, so the
search stops once that threshold is strictly below the cutoff of each of the anchor's score windows
(Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2003). Merging the
per-shard top-k gives the global top-k, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    struct,
    transform,
)

from reeltrail.functions.columns import filled, hash_bucket, null_as_false
from reeltrail.llm.frames import column
from reeltrail.llm.tasks import register_pickle_by_value
from reeltrail.operators.ranking import top_k
from reeltrail.session import get_shuffle_partitions
from reeltrail.storage import materialize

register_pickle_by_value(__name__)

ScoreWindow = tuple[int, int]
ANY_SCORE: ScoreWindow = (-(2**63), 2**63 - 1)

_INITIAL_DEPTH = 8
_DEPTH_GROWTH_FACTOR = 4


class SortedLists:
    """An index of integer vectors, with one sorted list of rows per dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.stack([ascending, ascending[:, ::-1]])
        self._extent = np.abs(vectors.astype(np.float64)).max(axis=0, initial=0)

    def search(
        self,
        anchor: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
        candidate_mask: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, int]:
        """Find the top ``k`` rows in ``candidate_mask`` for each inclusive score window.

        Returns:
            The row indices for each window, ordered by descending score and then by index; the
            scores indexed by row; and the number of rows scored.
        """
        if np.abs(anchor.astype(np.float64)) @ self._extent >= 2.0**63:
            raise OverflowError(
                "the scores may not fit 64 bits; choose a smaller scale"
            )
        dimensions = np.flatnonzero(anchor)
        directions = (anchor[dimensions] > 0).astype(int)
        top_rows = [np.empty(0, np.int64) for _ in windows]
        scores = np.zeros(len(candidate_mask), np.int64)
        unseen = candidate_mask.copy()
        active_windows = [i for i, (low, high) in enumerate(windows) if low <= high]
        depth = 0
        while active_windows and unseen.any():
            next_depth = max(_INITIAL_DEPTH, _DEPTH_GROWTH_FACTOR * depth)
            batch = self._lists[directions, dimensions, depth:next_depth]
            depth = next_depth
            # A zero anchor has no lists to scan and all rows tie, so mark every row as seen.
            seen = np.full(len(candidate_mask), not len(dimensions))
            seen[batch.ravel()] = True
            new_rows = np.flatnonzero(seen & unseen)
            unseen[new_rows] = False
            new_scores = scores[new_rows] = np.einsum(
                "ij,j->i", self.vectors[new_rows], anchor
            )
            threshold = self.vectors[batch[:, -1], dimensions] @ anchor[dimensions]
            for window_idx in list(active_windows):
                low, high = windows[window_idx]
                rows = np.concatenate(
                    [
                        top_rows[window_idx],
                        new_rows[(low <= new_scores) & (new_scores <= high)],
                    ]
                )
                rows = top_rows[window_idx] = rows[
                    np.lexsort((rows, -scores[rows]))[:k]
                ]
                # Compare strictly: at an equal threshold, an unseen row could still win a tie.
                if threshold < (scores[rows[-1]] if len(rows) == k else low):
                    active_windows.remove(window_idx)
        return (
            top_rows,
            scores,
            int(np.count_nonzero(candidate_mask) - np.count_nonzero(unseen)),
        )


def mine(
    embeddings: DataFrame,
    is_anchor: Column,
    vector: str = "embedding",
    label: str = "label",
    vec_id: str = "vec_id",
    num_positives: int = 5,
    num_negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    scale: int = 256,
    shard_rows: int = 2**13,
    block_anchors: int = 2**12,
) -> DataFrame:
    """Mine hard negatives: rows with a different label that score just below an anchor's positive.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its inner
    product with the anchor. Rows are ranked by descending score, then by ascending id.
    Anchor-positive pairs with no negatives are omitted, e.g. when the positive's score is below 0.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter
    and empty vectors are zero-padded. Rows are deduplicated by id, keeping the one with the
    smallest label and vector. Other columns are ignored, and empty input returns no rows. Scores
    that could overflow 64 bits fail the job instead of wrapping around.

    Args:
        is_anchor: Predicate on the columns of ``embeddings`` that selects the anchors.
        num_positives: Number of top-scoring rows with the anchor's label to use as positives,
            excluding the anchor itself.
        num_negatives: Maximum number of negatives returned per positive.
        percent_range: Minimum and maximum score of a negative, as percentages of the positive's.
        shard_rows: Approximate number of rows a task holds at a time. Does not affect the result.
        block_anchors: Approximate number of anchors a task holds at a time. Does not affect the
            result.

    Returns:
        ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
        ``negative_score``.
    """
    if min(num_positives, num_negatives) < 1:
        raise ValueError("ask for at least one positive and one negative")
    quantized_df = materialize(
        _quantize_embeddings(embeddings, is_anchor, vector, label, vec_id, scale)
    )
    row_count, anchor_count = quantized_df.agg(
        count("*"), count_if("is_anchor")
    ).first()
    grid_shape = (row_count // shard_rows + 1, anchor_count // block_anchors + 1)
    anchors = quantized_df.filter("is_anchor")

    positive_candidates_df = _search_tiles(
        quantized_df,
        anchors,
        grid_shape,
        lambda tile: tile.positives(num_positives),
        ["id", "positive_id", "positive_score"],
    )
    top_positives_df = top_k(
        positive_candidates_df,
        ["id"],
        [desc("positive_score"), "positive_id"],
        num_positives,
    )
    anchor_positives_df = top_positives_df.groupBy("id").agg(
        collect_list(array("positive_id", "positive_score")).alias("positives")
    )
    negative_candidates_df = _search_tiles(
        quantized_df,
        anchors.join(anchor_positives_df, "id"),
        grid_shape,
        lambda tile: tile.negatives(num_negatives, percent_range),
        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
    )
    pair_keys = ["anchor_id", "positive_id"]
    ranked_df = top_k(
        negative_candidates_df,
        pair_keys,
        [desc("negative_score"), "negative_id"],
        num_negatives,
    )
    return ranked_df.select(
        *pair_keys, "rank", "negative_id", "positive_score", "negative_score"
    )


class _Tile:
    """One shard of rows, sorted by id, paired with one block of anchors."""

    def __init__(self, rows: pa.Table, anchors: pa.Table) -> None:
        rows, self.anchors = rows.sort_by("id"), anchors
        combined = pa.concat_tables(
            table.select(["label", "vector"]) for table in (rows, anchors)
        )
        lengths = pc.list_value_length(combined["vector"]).to_numpy()
        vectors = np.zeros((len(combined), lengths.max(initial=0)), np.int64)
        value_mask = np.arange(vectors.shape[1]) < lengths[:, None]
        vectors[value_mask] = pc.list_flatten(combined["vector"]).to_numpy()
        labels = (
            combined["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        self.ids = rows["id"].to_numpy()
        num_rows = len(rows)
        self.labels = labels[:num_rows]
        self.vectors = vectors[:num_rows]
        self.queries = list(
            zip(
                anchors["id"].to_pylist(),
                labels[num_rows:].tolist(),
                vectors[num_rows:],
            )
        )

    def positives(self, k: int) -> Iterator[tuple[int, ...]]:
        @cache
        def get_label_index(label: int) -> tuple[np.ndarray, SortedLists]:
            label_mask = self.labels == label
            return self.ids[label_mask], SortedLists(self.vectors[label_mask])

        for anchor_id, label, anchor in self.queries:
            ids, index = get_label_index(label)
            (top_rows,), scores, _ = index.search(
                anchor, [ANY_SCORE], k, ids != anchor_id
            )
            yield from ((anchor_id, ids[row], scores[row]) for row in top_rows)

    def negatives(
        self, k: int, percent_range: tuple[int, int]
    ) -> Iterator[tuple[int, ...]]:
        index, (min_percent, max_percent) = SortedLists(self.vectors), percent_range
        positives = self.anchors["positives"].to_pylist()
        for (anchor_id, label, anchor), pairs in zip(self.queries, positives):
            windows = [
                (-(-min_percent * score // 100), max_percent * score // 100)
                for _, score in pairs
            ]
            rows_by_window, scores, _ = index.search(
                anchor, windows, k, self.labels != label
            )
            for pair, top_rows in zip(pairs, rows_by_window):
                yield from (
                    (anchor_id, *pair, self.ids[row], scores[row]) for row in top_rows
                )


def _search_tiles(
    candidates: DataFrame,
    anchors: DataFrame,
    grid_shape: tuple[int, int],
    search_fn: Callable[[_Tile], Iterator[tuple[int, ...]]],
    output_cols: list[str],
) -> DataFrame:
    """Apply ``search_fn`` to every (shard, block) tile and return the combined results."""
    num_shards, num_blocks = grid_shape
    num_partitions = max(
        get_shuffle_partitions(candidates.sparkSession), num_shards, num_blocks
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        tiled_df = df.withColumn(bucket_col, hash_bucket(num_buckets, "id"))
        tiled_df = tiled_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        tiled_df = tiled_df.toDF(*tiled_df.columns)
        return tiled_df.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = np.array(list(search_fn(_Tile(shard, block))), np.int64).reshape(
            -1, len(output_cols)
        )
        return pa.table(list(results.T), output_cols)

    tiles = group_by_tile(candidates, "shard", num_shards, "block", num_blocks).cogroup(
        group_by_tile(anchors, "block", num_blocks, "shard", num_shards)
    )
    return tiles.applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in output_cols)
    )


def _quantize_embeddings(
    embeddings: DataFrame,
    is_anchor: Column,
    vector: str,
    label: str,
    vec_id: str,
    scale: int,
) -> DataFrame:
    """Drop invalid rows, quantize vectors to integers and deduplicate by ``id``."""
    df = embeddings.select(
        column(vec_id).cast("long").alias("id"),
        column(label).alias("label"),
        column(vector).cast("array<double>").alias("vector"),
        null_as_false(is_anchor).alias("is_anchor"),
    )
    is_finite = forall("vector", lambda x: null_as_false(F.abs(x) < float("inf")))
    quantized = transform("vector", lambda x: floor(x * scale)).alias("vector")
    return (
        df.filter(filled("id", "label") & is_finite)
        .groupBy("id")
        .agg(
            F.min(struct("label", quantized)).alias("row"),
            F.max("is_anchor").alias("is_anchor"),
        )
        .select(
            "id",
            col("row.label").cast("string").alias("label"),
            "row.vector",
            "is_anchor",
        )
    )
