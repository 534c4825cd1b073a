"""Near-duplicate clustering with SimHash and covering locality-sensitive hashing (LSH).

Each bit position is assigned a non-zero vector of ``r + 1`` bits, and each non-zero vector ``v``
defines a mask: the positions whose vector has an odd inner product with ``v``. Any ``r`` positions
span a proper subspace, so some ``v`` is orthogonal to all of them, and its mask clears every bit
in which two fingerprints within Hamming distance ``r`` differ. Such a pair therefore always shares
a bucket, while each mask still keeps about half the bits (Pagh, "Locality-sensitive hashing
without false negatives", 2016).
"""

from __future__ import annotations

import random
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from reeltrail.llm.buckets import build_bucket_edges
from reeltrail.llm.components import assign_component_ids, connected_components
from reeltrail.llm.decisions import select_rows_by_key, with_row_key
from reeltrail.llm.frames import column, text_or_empty
from reeltrail.llm.tasks import map_arrow_slices, register_pickle_by_value
from reeltrail.storage import materialize

register_pickle_by_value(__name__)

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536
_CHUNK_SIZE = 512


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bitwise majority of its shingles' XXH64."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    majority_bits = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority_bits.tobytes(), "big", signed=True)


def build_covering_masks(radius: int) -> list[int]:
    """Build signed 64-bit masks such that any ``radius`` bits are all cleared by at least one."""
    if not 0 <= radius <= 8:
        raise ValueError(
            "the radius must be from 0 to 8: the number of masks doubles with it"
        )
    vectors = range(1, 2 ** (radius + 1))
    # Distribute the vectors evenly across bit positions so that the masks are equally selective.
    bit_vectors = random.Random(0).sample(vectors, len(vectors)) * _FINGERPRINT_BITS
    masks = (
        sum(
            ((bit_vectors[bit] & vector).bit_count() % 2) << bit
            for bit in range(_FINGERPRINT_BITS)
        )
        for vector in vectors
    )
    return [
        mask - (mask >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS) for mask in masks
    ]


def compute_fingerprints(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 4
) -> DataFrame:
    """Return each row's ``doc_id`` and its `simhash` as ``fingerprint``."""

    def hash_batch(batch: pa.RecordBatch) -> dict[str, list[int]]:
        return {
            "fingerprint": [
                simhash(utf8, shingle_words) for utf8 in batch["text"].to_pylist()
            ]
        }

    texts = docs.select(
        column(doc_id).alias("doc_id"), text_or_empty(text).cast("binary").alias("text")
    )
    return map_arrow_slices(
        texts, "text", hash_batch, "fingerprint long", keep=["doc_id"]
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, chunk_size: int = _CHUNK_SIZE
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each fingerprint's connected component.

    Identical fingerprints collapse into one graph node, so exact duplicates add no comparisons.
    ``chunk_size`` only controls task size; it never causes an edge to be missed.
    """
    fingerprints = materialize(
        fingerprints.withColumn("doc_id", col("doc_id").cast("long"))
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = _build_edges(nodes.dropna(), max_distance, chunk_size)
    return assign_component_ids(fingerprints, "fingerprint", nodes, edges).select(
        *fingerprints.columns, "component_id"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Transitively cluster documents whose fingerprints differ by at most ``max_distance`` bits.

    The full text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has fingerprint zero and
    is clustered like any other. A tied bit vote resolves to 0. Duplicate rows are preserved. A row
    with a null id joins the cluster of an identical fingerprint, or otherwise gets a null
    ``component_id``. Other columns are ignored, and empty input returns no rows.

    Returns:
        One row per input row: ``doc_id``, ``fingerprint`` as a long, and ``component_id``, the
        smallest id in its cluster.
    """
    return cluster_fingerprints(
        compute_fingerprints(docs, text, doc_id, shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns.

    Text is processed as in `cluster_near_duplicates`. Here the fingerprints themselves are the node
    ids, so document ids may be null, non-unique or of any orderable type. Null ids sort last.
    """
    keyed_docs, key_col = with_row_key(docs, doc_id, text)
    sort_key = struct(col("doc_id.id").isNull().alias("nameless"), "doc_id")
    fingerprints = materialize(
        compute_fingerprints(keyed_docs, text, key_col, shingle_words)
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    nodes = nodes.withColumn("node", col("fingerprint"))
    edges = _build_edges(nodes.drop("first"), max_distance, _CHUNK_SIZE)
    representatives = (
        nodes.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("parent", "node"))
        .agg(F.min("first").alias("first"))
    )
    return select_rows_by_key(
        keyed_docs,
        key_col,
        fingerprints.select("doc_id"),
        representatives.select("first.doc_id"),
    )


def _build_edges(nodes: DataFrame, max_distance: int, chunk_size: int) -> DataFrame:
    """Build edges that connect all nodes whose fingerprints are within ``max_distance`` bits."""
    bucket_keys = [
        xxhash64(
            lit(table_index), col("fingerprint").bitwiseAND(lit(mask).cast("long"))
        )
        for table_index, mask in enumerate(build_covering_masks(max_distance))
    ]
    members = nodes.withColumn("bucket", explode(array(*bucket_keys)))
    return build_bucket_edges(
        members, partial(_make_hamming_predicate, max_distance), chunk_size
    )


def _make_hamming_predicate(max_distance: int, members: pa.Table):
    fingerprints = members["fingerprint"].to_numpy().view(np.uint64)
    return (
        lambda left, right: np.bitwise_count(fingerprints[left] ^ fingerprints[right])
        <= max_distance
    )
