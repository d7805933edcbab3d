"""Extract the main text of web pages by diffing each page against its neighbours in URL order on the same host.

Neighbouring pages share a template, so lines that appear in both in the same order are treated as template text. This
catches boilerplate that the markup does not identify. Boilerplate that varies between pages, such as adverts and
comments, is removed by markup heuristics instead (see ``html_lines``).
"""

from __future__ import annotations

import bisect
import functools
import itertools
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, xxhash64

from creditloom.llm.alignment import find_common_lines
from creditloom.llm.html_lines import PAGE_SCHEMA, Page, parse_page
from creditloom.llm.rows import get_column_type
from creditloom.llm.tasks import ColumnBatch, map_batches, map_partitions
from creditloom.llm.urls import extract_host, extract_path
from creditloom.llm.words import iter_chunk_slices

# A neighbour with the same title and at least this fraction of a page's text is a duplicate, so it is not used for
# template detection.
DUPLICATE_THRESHOLD = 0.8
# If the markup declares no article, use the smallest container with the headline and at least the first fraction of
# the remaining text. If there is no headline, use the smallest container with at least the second fraction.
HEADLINE_CONTAINER_RATIO = 0.2
DENSEST_CONTAINER_RATIO = 0.8

_SORT_COLUMNS = ("host", "path", "tie")
_PAGES_PER_BATCH = 256

_SortKey = tuple[str, str, int]


class _PageRecord(NamedTuple):
    page_id: Any
    url: str | None
    host: str
    is_guest: bool
    page: Page


def extract_main_text(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per page with ``page_id``, ``url`` and the ``blocks`` of its main text in document order.

    Each page is parsed once, and only the parsed lines are shuffled, range-partitioned by (host, path). A large host
    can span many partitions, so the first and last page of each partition are replicated to the adjacent partition
    (flagged ``is_guest``). Every page is therefore compared with its actual neighbours.

    NULL or empty HTML yields no blocks, and pages are never truncated. Only markup heuristics apply to a page that is
    the only one on its host, or has no host because its URL is NULL or malformed. Ties on path are broken by a hash of
    id and URL. Duplicate rows are preserved and are not treated as each other's template. Empty input returns no rows,
    and other columns are not read.
    """
    keyed_df = pages.select(
        col(id_column).alias("page_id"),
        col(url_column).alias("url"),
        extract_host(url_column).alias("host"),
        extract_path(url_column).alias("path"),
        xxhash64(id_column, url_column).alias("tie"),
        col(html_column).alias("html"),
    )
    partition_bounds = _compute_partition_bounds(keyed_df)
    id_schema = f"page_id {get_column_type(keyed_df, 'page_id')}, url string"
    schema = f"{id_schema}, host string, path string, tie long, page {PAGE_SCHEMA}, range int, is_guest boolean"
    parsed_df = map_batches(
        keyed_df, functools.partial(_parse_and_partition, ends=partition_bounds), schema
    )
    sorted_df = parsed_df.repartitionById(
        max(len(partition_bounds), 1), "range"
    ).sortWithinPartitions(*_SORT_COLUMNS, "page")
    return map_partitions(
        sorted_df.select(*_PageRecord._fields),
        _extract_partition_text,
        f"{id_schema}, blocks array<string>",
    )


def extract_main_lines(page: Page, neighbours: Sequence[Page]) -> list[str]:
    """Return the page's article lines, excluding those shared with all of its non-duplicate neighbours.

    Plain paragraphs of a declared article are never removed, since two articles may quote the same text.
    """
    alignments = [
        (neighbour, find_common_lines(page.lines, neighbour.lines))
        for neighbour in neighbours
    ]
    templates = [
        shared
        for neighbour, shared in alignments
        if not _is_duplicate_page(page, neighbour, shared)
    ]
    template_indices = (
        set.intersection(*templates).difference(page.prose) if templates else set()
    )
    lines = ["" if i in template_indices else line for i, line in enumerate(page.lines)]
    return [
        line
        for start, end in _find_article_ranges(page, lines)
        for line in lines[start:end]
        if line
    ]


def _is_duplicate_page(page: Page, neighbour: Page, shared_indices: set[int]) -> bool:
    shared_length = sum(len(page.lines[i]) for i in shared_indices)
    total_length = sum(map(len, page.lines))
    has_heading = page.title or page.headlines
    same_heading = (
        has_heading
        and page.title == neighbour.title
        and shared_indices.issuperset(page.headlines)
    )
    return (
        shared_length >= DUPLICATE_THRESHOLD * total_length
        if same_heading
        else page.lines == neighbour.lines
    )


def _find_article_ranges(page: Page, lines: Sequence[str]) -> Sequence[Sequence[int]]:
    """Locate the article among the remaining lines, to exclude teasers and comments that the markup does not flag."""
    headlines = [i for i in page.headlines if lines[i]]

    def has_headline(start: int, end: int) -> bool:
        return bisect.bisect_left(headlines, start) < bisect.bisect_left(headlines, end)

    if articles_with_headline := [
        article for article in page.articles if has_headline(*article)
    ]:
        return articles_with_headline
    if page.articles and not headlines:
        return page.articles
    offsets = [0, *itertools.accumulate(map(len, lines))]
    min_length = (
        HEADLINE_CONTAINER_RATIO if headlines else DENSEST_CONTAINER_RATIO
    ) * offsets[-1]
    containers = [
        (start, end)
        for start, end in page.boxes
        if offsets[end] - offsets[start] >= min_length
    ]
    containers = [
        span
        for span in containers
        if not headlines or span[0] <= headlines[0] and headlines[-1] < span[1]
    ]
    return [
        min(containers, key=lambda span: span[1] - span[0], default=(0, len(lines)))
    ]


def _compute_partition_bounds(df: DataFrame) -> list[tuple[_SortKey, _SortKey]]:
    """Return the min and max sort key of each range, without reading the HTML.

    There is at most one range per shuffle partition.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_df = df.select(struct(*_SORT_COLUMNS).alias("key")).repartitionByRange(
        n_partitions, "key"
    )
    bounds_df = (
        keys_df.withColumn("range", spark_partition_id())
        .groupBy("range")
        .agg(F.min("key"), F.max("key"))
    )
    return sorted(
        (tuple(min_key), tuple(max_key)) for _, min_key, max_key in bounds_df.collect()
    )


def _parse_and_partition(
    batch: pa.RecordBatch, ends: Sequence[tuple[_SortKey, _SortKey]]
) -> Iterator[ColumnBatch]:
    for chunk in iter_chunk_slices(batch["html"]):
        records = []
        for row in batch[chunk].to_pylist():
            row["page"] = tuple(parse_page(row.pop("html") or ""))
            key = tuple(row[name] for name in _SORT_COLUMNS)
            owner_id = bisect.bisect_right(ends, key, key=lambda bounds: bounds[0]) - 1
            min_key, max_key = ends[owner_id]
            for partition_id in range(
                max(owner_id - (key == min_key), 0),
                min(owner_id + (key == max_key) + 1, len(ends)),
            ):
                records.append(
                    row | {"range": partition_id, "is_guest": partition_id != owner_id}
                )
        yield {name: [record[name] for record in records] for name in records[0]}


def _extract_partition_text(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    preceding, current, following = itertools.tee(_iter_page_records(batches), 3)
    preceding, following = itertools.chain([None], preceding), itertools.chain(
        itertools.islice(following, 1, None), [None]
    )
    extracted = (
        (
            record.page_id,
            record.url,
            extract_main_lines(record.page, _filter_same_host(record, neighbours)),
        )
        for record, *neighbours in zip(current, preceding, following)
        if not record.is_guest
    )
    while rows := list(itertools.islice(extracted, _PAGES_PER_BATCH)):
        yield dict(zip(("page_id", "url", "blocks"), map(list, zip(*rows))))


def _iter_page_records(batches: Iterator[pa.RecordBatch]) -> Iterator[_PageRecord]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _PAGES_PER_BATCH):
            for row in batch.slice(offset, _PAGES_PER_BATCH).to_pylist():
                yield _PageRecord(**row | {"page": Page(**row["page"])})


def _filter_same_host(
    record: _PageRecord, neighbours: Sequence[_PageRecord | None]
) -> list[Page]:
    return [
        neighbour.page
        for neighbour in neighbours
        if neighbour and record.host and neighbour.host == record.host
    ]
