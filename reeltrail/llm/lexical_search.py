"""Top-k BM25 search with integer scores, using impact-sorted posting lists and no random access.

Each task indexes the documents in its own partition, so no text is shuffled and frequent terms
cause no skew. Within a shard, a term's posting list is sorted by impact, the part of the score
determined by document length and term frequency. Posting lists are only scanned sequentially, while
lower and upper bounds are tracked for each document's score (Fagin, Lotem and Naor, "Optimal
aggregation algorithms for middleware", 2003). Term weights and length statistics are computed over
the whole corpus, so merging the per-shard top k gives the exact global top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    regexp_extract_all,
    struct,
)

from reeltrail.functions.columns import hash_bucket
from reeltrail.joins import fits_broadcast, lookup_join
from reeltrail.llm.frames import ascii_lower, column, text_or_empty
from reeltrail.llm.tasks import (
    unflatten_bytes,
    flatten_texts,
    map_arrow_slices,
    concat_ranges,
    register_pickle_by_value,
    slice_batches,
)
from reeltrail.operators.ranking import top_k
from reeltrail.session import get_shuffle_partitions
from reeltrail.storage import materialize

register_pickle_by_value(__name__)

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CASE_FOLD_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0 for b in range(256)
).lower()

# Real terms are never empty, so the empty term is a sentinel for the row with a shard's doc ids.
_DOC_IDS_TERM = b""
_POSTING_LIST_SCHEMA = (
    "shard long, term binary, documents long, postings binary, ids array<long>"
)
_POSTING_DTYPE = np.dtype([("doc", "<i4"), ("impact", "<i4")])
_READ_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (``k1``) and length normalization (``b``), in percent."""

    k1: int = 200
    b: int = 50

    def impacts(self, frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 10**10 * frequencies // (10_000 * frequencies + self.k1 * norms)

    def norms(self, lengths: np.ndarray, num_docs: int, total_terms: int) -> np.ndarray:
        """Return each document's length normalization factor in percent (100 at average length)."""
        relative_lengths = [
            self.b * length * num_docs // total_terms for length in lengths.tolist()
        ]
        return 100 - self.b + np.array(relative_lengths, np.int64)


@dataclass(frozen=True)
class InvertedIndex:
    """Materialized posting lists per shard and term, and the count of documents with any term."""

    lists: DataFrame
    documents: int


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    text: str = "text",
    doc_id: str = "doc_id",
    item_text: str = "text",
    item_id: str = "item_id",
) -> DataFrame:
    """Run `build_index` and `search`, indexing only the query terms if they fit in a broadcast."""
    query_terms = materialize(
        _extract_query_terms(items, item_text, item_id).select("term").distinct()
    )
    only_terms = (
        query_terms.toArrow()["term"].combine_chunks()
        if fits_broadcast(query_terms)
        else None
    )
    return search(
        build_index(docs, text, doc_id, only_terms=only_terms),
        items,
        k,
        item_text,
        item_id,
    )


def build_index(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    bm25: Bm25Params = Bm25Params(),
    only_terms: pa.Array | None = None,
    shard_postings: int = 2**21,
) -> InvertedIndex:
    """Build an inverted index over the full text of every row, lowercasing only A-Z.

    Null texts and texts without terms are ignored. Every other row counts as a document, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces an empty
    index.

    Args:
        only_terms: Terms to index, as bytes. Defaults to all. Document lengths count every term.
        shard_postings: Approximate number of (term, document) pairs a task holds in memory at once.
    """
    rows = docs.select(
        column(doc_id).cast("long").alias("doc_id"),
        text_or_empty(text).cast("binary").alias("text"),
    )
    lengths = map_arrow_slices(
        rows.select("text"), "text", _compute_doc_lengths, "length long"
    )
    num_docs, total_terms = lengths.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _group_into_shards(batches, only_terms, shard_postings)
        for shard_id, parts in enumerate(shards, TaskContext.get().partitionId() << 32):
            norms = bm25.norms(
                np.concatenate([part.lengths for part in parts]), num_docs, total_terms
            )
            yield from _build_posting_lists(shard_id, parts, norms, bm25).to_batches()

    return InvertedIndex(
        materialize(rows.mapInArrow(index_partition, _POSTING_LIST_SCHEMA)), num_docs
    )


def search(
    index: InvertedIndex,
    items: DataFrame,
    k: int = 50,
    text: str = "text",
    item_id: str = "item_id",
    block_terms: int = 2**16,
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0, with ties broken by id, nulls last.

    The score is the sum of weight times impact over the item's distinct terms. A term that occurs
    in ``df`` of ``N`` documents has the IDF weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.

    Rows with the same id, including null, form one query with the terms of all their texts, which
    may be of any length. An item with no indexed terms, such as one with a null or empty text,
    returns no rows. Other columns are ignored.

    Args:
        block_terms: Approximate number of query terms a task holds in memory at once.

    Returns:
        ``item_id``, ``rank`` (starting at 1), ``doc_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_terms = materialize(_extract_query_terms(items, text, item_id))
    num_blocks = query_terms.count() // block_terms + 1
    query_terms = query_terms.withColumn("block", hash_bucket(num_blocks, "item_id"))

    term_and_sentinel = explode(array("term", lit(_DOC_IDS_TERM))).alias("term")
    lookup_terms = materialize(
        query_terms.select("block", term_and_sentinel).distinct()
    )
    idf_ratio = lit(2.0 * index.documents + 2) / (2 * F.sum("documents") + 1)
    doc_frequencies = index.lists.select("term", "documents")
    can_broadcast = fits_broadcast(lookup_terms)
    weights = materialize(
        lookup_join(doc_frequencies, lookup_terms, ["term"], small=can_broadcast)
        .groupBy("block", "term")
        .agg(floor(1000 * log(idf_ratio)).alias("weight"))
    )
    posting_lists = lookup_join(index.lists, weights, ["term"], small=can_broadcast)

    # Pack each block of queries into a single row and replicate it to every shard.
    queries = query_terms.groupBy("block", "item_id").agg(
        collect_list("term").alias("terms")
    )
    query = struct("item_id", "terms")
    query_blocks = queries.groupBy("block").agg(collect_list(query).alias("items"))
    shard_queries = posting_lists.filter(col("term") == lit(_DOC_IDS_TERM)).select(
        "shard", "block"
    )
    shard_queries = lookup_join(
        shard_queries, materialize(query_blocks), ["block"]
    ).select("shard", "block", "items")

    num_partitions = max(
        get_shuffle_partitions(items.sparkSession), index.lists.rdd.getNumPartitions()
    )
    grouped_lists, grouped_queries = (
        side.toDF(*side.columns)
        .repartition(num_partitions, "shard", "block")
        .groupBy("shard", "block")
        for side in (posting_lists, shard_queries)
    )
    candidates = grouped_lists.cogroup(grouped_queries).applyInArrow(
        lambda shard, query_block: _search_shard(shard, query_block, k),
        f"item_id {query_terms.schema['item_id'].dataType.simpleString()}, doc_id long, score long",
    )
    ranked = top_k(
        candidates, ["item_id"], [desc("score"), asc_nulls_last("doc_id")], k
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def find_top_k_documents(
    postings: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    weights: np.ndarray,
    num_docs: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Find the top ``k`` of ``num_docs`` documents by scanning the lists ``postings[start:end]``.

    A document's lower bound is its score accumulated so far. Its upper bound adds the score of the
    next posting in each list where it has not appeared yet. A document is pruned once its upper
    bound cannot beat the ``k``-th lower bound, even on the tie-break. Each list is scanned until it
    is exhausted or all remaining candidates have appeared in it, so their final scores are exact.

    Returns:
        The document indices ordered by descending score and then by index, their scores, and the
        number of postings read.
    """
    docs = postings["doc"]
    impacts = postings["impact"]
    list_ids = np.arange(len(starts))
    lower = np.zeros(num_docs, np.int64)
    is_candidate = np.ones(num_docs, bool)
    top_docs = seen_docs = seen_lists = np.empty(0, np.int64)
    cursors, step = starts, k
    while (lengths := np.minimum(ends - cursors, step)).any():
        positions = concat_ranges(cursors, lengths)
        candidate_hits = np.flatnonzero(is_candidate[docs[positions]])
        positions = positions[candidate_hits]
        source_lists = list_ids.repeat(lengths)[candidate_hits]
        np.add.at(lower, docs[positions], weights[source_lists] * impacts[positions])
        seen_docs = np.append(seen_docs, docs[positions])
        seen_lists = np.append(seen_lists, source_lists)
        cursors = cursors + lengths
        step = step * _READ_GROWTH_FACTOR

        next_scores = (
            weights * impacts[np.minimum(cursors, ends - 1)] * (cursors < ends)
        )
        upper = lower + next_scores.sum()
        np.subtract.at(upper, seen_docs, next_scores[seen_lists])
        top_docs = _top_k_by_score(lower, np.flatnonzero(is_candidate & (lower > 0)), k)
        if len(top_docs) == k:
            kth_doc = top_docs[-1]
            is_candidate &= upper >= lower[kth_doc] + (np.arange(num_docs) > kth_doc)
            unpruned = np.flatnonzero(is_candidate[seen_docs])
            seen_docs = seen_docs[unpruned]
            seen_lists = seen_lists[unpruned]
            seen_per_list = np.bincount(seen_lists, minlength=len(list_ids))
            ends = np.where(
                seen_per_list == np.count_nonzero(is_candidate), cursors, ends
            )
    return top_docs, lower[top_docs], int((cursors - starts).sum())


def _top_k_by_score(scores: np.ndarray, docs: np.ndarray, k: int) -> np.ndarray:
    if len(docs) > k:
        docs = docs[scores[docs] >= np.partition(scores[docs], -k)[-k]]
    return docs[np.argsort(-scores[docs], kind="stable")[:k]]


def _search_shard(posting_lists: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    """Return one shard's top ``k`` documents for each item in a query block."""
    doc_ids = pc.list_flatten(posting_lists["ids"])
    posting_lists = posting_lists.filter(pc.greater(posting_lists["weight"], 0))
    data, offsets = flatten_texts(posting_lists["postings"].combine_chunks())
    postings = data.view(_POSTING_DTYPE)
    offsets = offsets // _POSTING_DTYPE.itemsize
    weights = posting_lists["weight"].to_numpy()
    item_ids, terms = pc.list_flatten(query_block["items"]).combine_chunks().flatten()
    term_list_ids = (
        pc.index_in(terms.flatten(), posting_lists["term"]).fill_null(-1).to_numpy()
    )

    docs, scores = [], []
    for list_ids in np.split(
        term_list_ids, np.cumsum(terms.value_lengths().to_numpy())[:-1]
    ):
        list_ids = list_ids[list_ids >= 0]
        result = find_top_k_documents(
            postings,
            offsets[list_ids],
            offsets[list_ids + 1],
            weights[list_ids],
            len(doc_ids),
            k,
        )
        docs.append(result[0])
        scores.append(result[1])
    columns = {
        "item_id": item_ids.take(np.arange(len(docs)).repeat(list(map(len, docs)))),
        "doc_id": doc_ids.take(np.concatenate(docs)),
        "score": np.concatenate(scores),
    }
    return pa.table(columns)


def _extract_query_terms(items: DataFrame, text: str, item_id: str) -> DataFrame:
    terms = array_distinct(
        regexp_extract_all(ascii_lower(text_or_empty(text)), lit(TERM_PATTERN), 0)
    )
    rows = items.select(column(item_id).alias("item_id"), explode(terms).alias("term"))
    return rows.withColumn("term", col("term").cast("binary")).distinct()


class _TermCounts(NamedTuple):
    """Sparse term frequencies for a batch of documents over the vocabulary ``terms``."""

    ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    term_numbers: np.ndarray
    doc_numbers: np.ndarray
    frequencies: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the case-folded bytes (0 between terms), term start offsets and term count per text."""
    data, offsets = flatten_texts(pc.binary_join_element_wise(b"", texts, b"", b" "))
    folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    in_term = folded != 0
    starts = np.flatnonzero(in_term[1:] > in_term[:-1]) + 1
    return folded, starts, np.diff(starts.searchsorted(offsets))


def _compute_doc_lengths(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {"length": _tokenize(rows["text"])[2]}


def _count_term_frequencies(
    rows: pa.RecordBatch, only_terms: pa.Array | None
) -> _TermCounts:
    folded, starts, doc_lengths = _tokenize(rows["text"])
    in_term = folded != 0
    term_lengths = np.flatnonzero(in_term[1:] < in_term[:-1]) + 1 - starts
    encoded = unflatten_bytes(
        folded[in_term], np.append(0, np.cumsum(term_lengths))
    ).dictionary_encode()
    terms = encoded.dictionary.cast(pa.binary())
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    docs = np.arange(len(rows)).repeat(doc_lengths)
    if only_terms is not None:
        term_mask = pc.is_in(terms, only_terms).to_numpy(zero_copy_only=False)
        matches = np.flatnonzero(term_mask[term_ids])
        terms = terms.filter(term_mask)
        term_ids = term_mask.cumsum()[term_ids[matches]] - 1
        docs = docs[matches]
    pairs, frequencies = np.unique(term_ids * len(rows) + docs, return_counts=True)
    return _TermCounts(
        rows["doc_id"], doc_lengths, terms, *np.divmod(pairs, len(rows)), frequencies
    )


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], only_terms: pa.Array | None, shard_postings: int
) -> Iterator[list[_TermCounts]]:
    parts, shard_size = [], 0
    for rows in slice_batches(batches, "text"):
        part = _count_term_frequencies(rows, only_terms)
        if len(part.frequencies):
            # Copy the ids so that the batch, including its text buffers, can be freed.
            parts.append(part._replace(ids=pa.concat_arrays([part.ids])))
            shard_size += len(part.frequencies) + len(rows)
        if shard_size >= shard_postings:
            yield parts
            parts, shard_size = [], 0
    if parts:
        yield parts


def _build_posting_lists(
    shard_id: int, parts: list[_TermCounts], norms: np.ndarray, bm25: Bm25Params
) -> pa.Table:
    """Build a shard's `_POSTING_LIST_SCHEMA` rows, numbering its documents in id order."""
    doc_ids = pa.concat_arrays([part.ids for part in parts])
    encoded = pa.concat_arrays([part.terms for part in parts]).dictionary_encode()
    doc_offsets = np.cumsum([0, *(len(part.ids) for part in parts)])
    term_offsets = np.cumsum([0, *(len(part.terms) for part in parts)])
    docs = np.concatenate(
        [part.doc_numbers + offset for part, offset in zip(parts, doc_offsets)]
    )
    term_ids = np.concatenate(
        [part.term_numbers + offset for part, offset in zip(parts, term_offsets)]
    )
    term_ids = encoded.indices.to_numpy().astype(np.int64)[term_ids]
    impacts = bm25.impacts(
        np.concatenate([part.frequencies for part in parts]), norms[docs]
    )

    id_order = pc.sort_indices(doc_ids)
    posting_order = np.argsort((term_ids << 32) - impacts)
    postings = np.empty(len(posting_order), _POSTING_DTYPE)
    postings["doc"], postings["impact"] = (
        np.argsort(id_order.to_numpy())[docs[posting_order]],
        impacts[posting_order],
    )
    list_sizes = np.append(np.bincount(term_ids), 0)
    byte_offsets = np.append(0, np.cumsum(list_sizes)) * _POSTING_DTYPE.itemsize
    columns = {
        "shard": np.full(len(list_sizes), shard_id),
        "term": pa.concat_arrays([encoded.dictionary, pa.array([_DOC_IDS_TERM])]),
        "documents": list_sizes,
        "postings": unflatten_bytes(postings.view(np.uint8), byte_offsets).cast(
            pa.binary()
        ),
        "ids": pa.ListArray.from_arrays(
            [0] * len(list_sizes) + [len(doc_ids)], doc_ids.take(id_order)
        ),
    }
    return pa.table(columns)
