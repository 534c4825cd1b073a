"""Extract the main text of web pages by inferring each host's template from equivalence classes.

A token is an element or a text block, together with its path. Its occurrence vector holds its count
on each page of a host. Tokens with equal vectors form an equivalence class, because the same
template fragment emits them. A class is valid if it occurs on enough pages, contains markup and has
a consistent token order. If it repeats within a page, it must also nest properly with the other
repeating classes. The valid classes form the template for all of the host's layouts, and the
content between their tokens is data (Arasu and Garcia-Molina, "Extracting structured data from web
pages", 2003).

Occurrence vectors are never materialized. A grouped aggregation reduces each one to a hash, so a
host with a third of all pages causes no skew, and no sampling is needed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from reeltrail.functions.columns import digest
from reeltrail.joins import lookup_join
from reeltrail.llm.frames import column, text_or_empty, url_host
from reeltrail.llm.html_pages import BoilerplateLevel, Page
from reeltrail.llm.tasks import map_arrow_slices, register_pickle_by_value
from reeltrail.storage import materialize

register_pickle_by_value(__name__)

# A token's slot is its enclosing container, and a container is its own slot. An element's prose is
# the total prose of the blocks that have it as their slot.
_OUTLINE_SCHEMA = """identity long, elements array<long>,
    tokens array<struct<token: long, count: int, is_element: boolean, slot: long, prose: long>>"""
_PLACEMENTS_SCHEMA = "placings array<struct<class_id: long, order: long, parent: long>>"

# Templates up to this many tokens are attached whole to each page. Larger ones are joined by token.
_LISTED_TOKENS = 2000


def extract_articles(
    pages: DataFrame,
    html: str = "html",
    url: str = "url",
    page_id: str = "page_id",
    templates: DataFrame | None = None,
) -> DataFrame:
    """Extract each page's article text, removing the host's template and other boilerplate.

    The article is taken from the container of the template's highest-weighted slot and its
    headline, from the first to the last slot in it that holds data. Trailing records, such as
    comments, are dropped. So are elements marked up as a menu, header, footer, sidebar, notice,
    advert or form, unless they contain the article. Blocks within the article are never dropped for
    being short or duplicated. Character references are decoded, and whitespace within and between
    blocks is collapsed to a single space.

    If a host has too few pages, extraction falls back to the page's own markup and prose. Null,
    empty or malformed HTML of any length yields whatever text it contains, or an empty string.
    Pages without a host are grouped under the empty host. Ties between slots go to the first one.
    Duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.

    Args:
        templates: The output of `infer_templates`. Inferred from ``pages`` by default.

    Returns:
        One row per input row, with ``page_id``, ``url`` and ``text``.
    """
    if templates is None:
        templates = infer_templates(pages, html, url)
    fixed_text_entries = transform(
        "fixed_texts",
        lambda token: struct(
            token.alias("token"), lit(None).cast("double").alias("usual_prose")
        ),
    )
    entries = templates.select(
        "host", "is_record", inline(concat(fixed_text_entries, "slots"))
    )
    rows = pages.select(
        column(page_id).alias("page_id"),
        column(url).alias("url"),
        url_host(column(url)).alias("host"),
        text_or_empty(html).cast("binary").alias("html"),
    )

    def extract_tokens(df: DataFrame) -> DataFrame:
        return map_arrow_slices(
            df,
            "html",
            _extract_page_tokens,
            "tokens array<long>",
            keep=["host", "page"],
        )

    joined = _join_host_entries(rows, entries, digest(col("html")), extract_tokens)
    return map_arrow_slices(
        joined, "html", _extract_main_texts, "text string", keep=["page_id", "url"]
    )


def infer_templates(
    pages: DataFrame,
    html: str = "html",
    url: str = "url",
    min_pages: int = 3,
    min_agreement: float = 0.9,
) -> DataFrame:
    """Infer each host's valid equivalence classes, after deduplicating pages by `Page.identity`.

    Args:
        min_pages: Minimum number of pages a class must occur on, regardless of the host's size.
        min_agreement: Minimum fraction of a class's pages that must agree on its order and parent.

    Returns:
        One row per class, with ``host``, ``class_id``, ``parent`` (null unless the class repeats
        within another repeating class), the page count ``pages``, the tokens of its ``elements``
        and ``fixed_texts``, its ``slots`` with their average prose, and ``is_record`` (true if it
        has several elements that repeat together).
    """
    rows = pages.select(
        url_host(column(url)).alias("host"),
        text_or_empty(html).cast("binary").alias("html"),
    )
    outlines = materialize(
        map_arrow_slices(
            rows, "html", _extract_outlines, _OUTLINE_SCHEMA, keep=["host"]
        )
        .groupBy("host", "identity")
        .agg(F.min(struct("elements", "tokens")).alias("page"))
        .select("host", "identity", "page.*")
    )
    tokens = materialize(_find_frequent_tokens(outlines, min_pages))
    valid_classes = _find_valid_classes(
        outlines, tokens.filter("is_element"), min_agreement
    )
    return _summarize_classes(tokens.join(valid_classes, ["host", "class_id"]))


def _join_host_entries(
    pages: DataFrame,
    entries: DataFrame,
    key: Column,
    extract_tokens: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Attach to each page an array of its host's ``entries``, covering at least the page's tokens.

    For hosts with few entries, each page gets all of them and a null ``page``. For other hosts,
    ``page`` is set to ``key``, and each page gets only the entries matching the ``tokens`` that
    ``extract_tokens`` returns for that host and page.
    """
    entries = materialize(entries)
    entry = struct(*(name for name in entries.columns if name != "host"))
    entry_counts = entries.groupBy("host").count()
    large_hosts = materialize(
        entry_counts.filter(col("count") > _LISTED_TOKENS).select("host")
    )
    small_host_entries = entries.join(large_hosts, "host", "left_anti")
    entries_by_host = materialize(
        small_host_entries.groupBy("host").agg(collect_list(entry).alias("entries"))
    )
    joined_by_host = lookup_join(pages, entries_by_host, ["host"], "left")
    joined_by_host = joined_by_host.withColumn("page", lit(None).cast("binary"))
    if large_hosts.isEmpty():
        return joined_by_host
    large_host_pages = lookup_join(pages, large_hosts, ["host"]).withColumn(
        "page", key.cast("binary")
    )
    page_tokens = extract_tokens(large_host_pages).select(
        "host", "page", explode("tokens").alias("token")
    )
    matched_entries = lookup_join(page_tokens, entries, ["host", "token"])
    entries_by_page = matched_entries.groupBy("host", "page").agg(
        collect_set(entry).alias("entries")
    )
    joined_by_page = lookup_join(
        large_host_pages, materialize(entries_by_page), ["host", "page"], "left"
    )
    return joined_by_host.join(large_hosts, "host", "left_anti").unionByName(
        joined_by_page
    )


def _find_frequent_tokens(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Return each host's frequent tokens, with their occurrence vector's hash as ``class_id``."""
    return (
        outlines.select("host", "identity", inline("tokens"))
        .groupBy("host", "token", "is_element", "slot")
        .agg(
            bit_xor(xxhash64("identity", "count")).alias("class_id"),
            F.count("*").alias("pages"),
            F.sum("count").alias("count"),
            F.sum("prose").alias("prose"),
        )
        .filter(col("pages") >= min_pages)
    )


def _find_valid_classes(
    outlines: DataFrame, elements: DataFrame, min_agreement: float
) -> DataFrame:
    """Return the classes whose order and ``parent`` agree on ``min_agreement`` of their pages."""
    repeats = (col("count") > col("pages")).alias("repeats")
    pages = _join_host_entries(
        outlines.select("host", "identity", "elements"),
        elements.select("host", "token", "class_id", repeats),
        col("identity").cast("string"),
        lambda df: df.select(
            "host", "page", array_distinct("elements").alias("tokens")
        ),
    )
    placement_counts = (
        pages.mapInArrow(
            _compute_batch_placements, f"host string, {_PLACEMENTS_SCHEMA}"
        )
        .select("host", inline("placings"))
        .groupBy("host", "class_id", "order", "parent")
        .count()
    )
    top_placements = placement_counts.groupBy("host", "class_id").agg(
        F.max(struct("count", "order", "parent")).alias("usual"),
        F.sum("count").alias("pages"),
    )
    is_consistent = col("usual.count") >= min_agreement * col("pages")
    return top_placements.filter(is_consistent & col("usual.order").isNotNull()).select(
        "host", "class_id", "usual.parent"
    )


def _summarize_classes(tokens: DataFrame) -> DataFrame:
    is_element = col("is_element")
    fixed_prose = F.sum(when(~is_element, col("prose")).otherwise(0))
    variable_prose = col("prose") - fixed_prose.over(Window.partitionBy("host", "slot"))
    slot = when(col("token") == col("slot"), struct("token", col("usual_prose")))
    return (
        tokens.withColumn("usual_prose", variable_prose / col("count"))
        .groupBy("host", "class_id", "parent", "pages")
        .agg(
            collect_list(when(is_element, col("token"))).alias("elements"),
            collect_list(when(~is_element, col("token"))).alias("fixed_texts"),
            collect_list(slot).alias("slots"),
            ((count_if(is_element) > 1) & (F.max("count") > col("pages"))).alias(
                "is_record"
            ),
        )
    )


def _parse_pages(rows: pa.RecordBatch) -> Iterator[Page]:
    return (Page(html.decode(errors="replace")) for html in rows["html"].to_pylist())


def _extract_outlines(rows: pa.RecordBatch) -> dict[str, list]:
    columns = defaultdict(list)
    for page in _parse_pages(rows):
        counts, prose = Counter(), Counter()
        for element in page.elements:
            counts[element.token, True, element.slot.token] += 1
        for block in page.blocks:
            # Skip blocks that are always dropped as boilerplate.
            if block.element.zone.mark < BoilerplateLevel.COMMENTS:
                counts[block.token, False, block.element.slot.token] += 1
                prose[block.token] += block.prose
                prose[block.element.slot.token] += block.prose
        columns["identity"].append(page.identity())
        columns["elements"].append([element.token for element in page.elements])
        columns["tokens"].append(
            [
                (token, count, is_element, slot, prose[token])
                for (token, is_element, slot), count in counts.items()
            ]
        )
    return columns


def _extract_page_tokens(rows: pa.RecordBatch) -> dict[str, list]:
    nodes_per_page = (
        (page.root, *page.elements, *page.blocks) for page in _parse_pages(rows)
    )
    return {
        "tokens": [list({node.token for node in nodes}) for nodes in nodes_per_page]
    }


def _parse_entries(
    rows: pa.RecordBatch, parse: Callable[[list[dict]], tuple]
) -> Iterator[tuple]:
    """Apply ``parse`` to each row's entries, caching the result when a host's pages share them."""
    host_cache: dict[str, tuple] = {}
    hosts = rows["host"].to_pylist()
    pages = rows["page"].to_pylist()
    for host, page, entries in zip(hosts, pages, rows["entries"]):
        if page is None and host not in host_cache:
            host_cache[host] = parse(entries.as_py() or [])
        yield host_cache[host] if page is None else parse(entries.as_py() or [])


def _split_classes(entries: list[dict]) -> tuple[dict[int, int], ...]:
    return tuple(
        {
            entry["token"]: entry["class_id"]
            for entry in entries
            if entry["repeats"] == repeats
        }
        for repeats in (False, True)
    )


def _compute_page_placements(
    tokens: Sequence[int],
    non_repeating: Mapping[int, int],
    repeating: Mapping[int, int],
) -> list[tuple[int, int | None, int | None]]:
    """Run `compute_class_placements` on repeating classes, and hash only the order of the others.

    Nesting is not checked for non-repeating classes. Together they form the page skeleton, where
    layout-specific parts interleave freely with parts shared between layouts.
    """
    orders = defaultdict(list)
    for token in tokens:
        if token in non_repeating:
            orders[non_repeating[token]].append(token)
    skeleton_placements = [
        (class_id, hash(tuple(order)), None) for class_id, order in orders.items()
    ]
    return skeleton_placements + compute_class_placements(tokens, repeating)


def _compute_batch_placements(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    placement_type = pa.struct(
        dict.fromkeys(("class_id", "order", "parent"), pa.int64())
    )
    for rows in batches:
        placements = [
            _compute_page_placements(elements.as_py(), *classes)
            for elements, classes in zip(
                rows["elements"], _parse_entries(rows, _split_classes)
            )
        ]
        yield pa.record_batch(
            {
                "host": rows["host"],
                "placings": pa.array(placements, pa.list_(placement_type)),
            }
        )


def compute_class_placements(
    tokens: Sequence[int], classes: Mapping[int, int]
) -> list[tuple[int, int | None, int | None]]:
    """Return the id, token order hash and parent class of each class on a page.

    The hash is null if the token order differs between repetitions, or if the class interleaves
    with an enclosing class instead of nesting inside it.
    """
    occurrences = [(classes[token], token) for token in tokens if token in classes]
    orders: dict[int, list[int]] = defaultdict(list)
    for class_id, token in dict.fromkeys(occurrences):
        orders[class_id].append(token)
    seen_counts = Counter()
    parents = {}
    invalid = set()
    open_classes = []
    for class_id, token in occurrences:
        order = orders[class_id]
        position = seen_counts[class_id] % len(order)
        seen_counts[class_id] += 1
        if token != order[position]:
            invalid.add(class_id)
        if position == 0:
            parents.setdefault(class_id, open_classes[-1] if open_classes else None)
            open_classes.append(class_id)
        elif class_id in open_classes:
            while open_classes[-1] != class_id:
                invalid.add(open_classes.pop())
        if position == len(order) - 1 and open_classes[-1:] == [class_id]:
            open_classes.pop()
    return [
        (
            class_id,
            None if class_id in invalid else hash(tuple(order)),
            parents[class_id],
        )
        for class_id, order in orders.items()
    ]


def _split_template(entries: list[dict]) -> tuple[set[int], set[int], dict[int, float]]:
    """Build the arguments of `Page.main_text`. Entries with null ``usual_prose`` are fixed text."""
    slots = [entry for entry in entries if entry["usual_prose"] is not None]
    return (
        {entry["token"] for entry in entries if entry["usual_prose"] is None},
        {slot["token"] for slot in slots if slot["is_record"]},
        {slot["token"]: slot["usual_prose"] for slot in slots},
    )


def _extract_main_texts(rows: pa.RecordBatch) -> dict[str, list[str]]:
    templates = _parse_entries(rows, _split_template)
    return {
        "text": [
            page.main_text(*template)
            for page, template in zip(_parse_pages(rows), templates)
        ]
    }
