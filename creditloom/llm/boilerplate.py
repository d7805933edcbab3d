"""Removal of boilerplate lines that occur on many sites, such as cookie notices and licence footers."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from creditloom.llm.rows import get_stashed_column, restore_columns, stash_columns
from creditloom.operators.joins import join_null_safe, skew_aware_join
from creditloom.sources.workspace import materialize

MIN_SITES = 8

# A line's sites are counted exactly if the estimate is within this many standard errors, plus one, of the threshold.
SKETCH_MARGIN_STD_ERRORS = 6

# A document is treated as a duplicate if several similarly frequent boilerplate lines make up this fraction of its bytes.
DUPLICATE_THRESHOLD = 0.8


def remove_boilerplate(
    documents: DataFrame,
    *,
    min_sites: int = MIN_SITES,
    spare_copies: bool = False,
    sketch_bits: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    count_column: str | None = "n_lines_removed",
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from each document, and add the number removed.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Remaining
    lines, including blank ones, are unchanged. Only distinct non-NULL sites are counted, so duplicate rows do not affect
    the site counts. NULL and empty texts pass through, and long texts are never truncated. Ids may be NULL or duplicated.
    All rows and other columns are preserved, except that an existing ``count_column`` is overwritten. Empty input
    returns no rows.

    An article duplicated across many sites consists entirely of such lines, so every copy would become empty. With
    ``spare_copies``, a document that would lose all or nearly all of its text keeps its body: the matched lines that
    are at most twice as frequent as the rarest one. The duplicates are then left to document-level deduplication.
    """
    stashed = stash_columns(
        documents,
        id=col(id_column),
        text=col(text_column),
        site=col(site_column).cast("string"),
    )
    stashed = stashed.withColumn("version", xxhash64("text"))
    lines = stashed.select(
        "id",
        "version",
        "site",
        posexplode(split("text", "\n")).alias("position", "content"),
    )
    lines = lines.withColumn("content", btrim("content", lit(" \t\r"))).where(
        "content != ''"
    )
    hashed = lines.withColumns(
        {"line": xxhash64("content"), "n_bytes": octet_length("content")}
    )
    occurrences = materialize(hashed.drop("content"), "lines")

    matches = skew_aware_join(
        occurrences,
        find_boilerplate_lines(occurrences, min_sites, sketch_bits),
        ["line"],
    )
    doc_matches = matches.groupBy("id", "version").agg(
        collect_set(struct("position", "n_uses", "n_bytes")).alias("marks")
    )
    annotated = join_null_safe(
        stashed.drop("text", "site"), doc_matches, ["id", "version"], "left"
    )
    annotated = annotated.withColumn(
        "lines", split(get_stashed_column(text_column), "\n")
    )
    removed_positions = (
        _removable_line_marks(get_stashed_column(text_column))
        if spare_copies
        else col("marks")
    )["position"]
    annotated = annotated.withColumn(
        "removed", coalesce(removed_positions, array().cast("array<int>"))
    )

    retained_positions = array_except(
        transform("lines", lambda _, position: position), "removed"
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda position: col("lines")[position]), "\n"
    )
    extra_columns = {count_column: size("removed").cast("long")} if count_column else {}
    return restore_columns(annotated, **{text_column: cleaned_text}, **extra_columns)


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return each ``line`` that occurs on at least ``min_sites`` sites, with its occurrence count ``n_uses``.

    ``occurrences`` must have ``line`` and ``site`` columns. HyperLogLog sketches of ``2 ** sketch_bits`` registers are
    merged before and after the shuffle, so a line on millions of sites costs a few kilobytes per task. Exact distinct
    counts are computed only for lines whose estimate is close to the threshold.
    """
    # The sketch skips empty strings, so add a prefix to count sites with an empty name.
    estimate = hll_sketch_estimate(
        hll_sketch_agg(concat(lit("@"), "site"), sketch_bits)
    )
    line_stats = occurrences.groupBy("line").agg(
        estimate.alias("estimate"), count("*").alias("n_uses")
    )
    margin = 1 + min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    candidates = line_stats.where(
        (col("estimate") >= min_sites - margin) & (col("n_uses") >= min_sites)
    )
    candidates = materialize(candidates, "line_spread")

    above_margin = col("estimate") > min_sites + margin
    borderline = skew_aware_join(
        occurrences.select("line", "site"),
        candidates.where(~above_margin).drop("estimate"),
        ["line"],
    )
    exact_counts = borderline.groupBy("line", "n_uses").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.where(col("n_sites") >= min_sites).drop("n_sites")
    return materialize(
        candidates.where(above_margin).drop("estimate").unionByName(confirmed),
        "widespread_lines",
    )


def _removable_line_marks(text: Column) -> Column:
    """Return the ``marks`` to remove. For a duplicated document, only lines much more frequent than its body qualify."""

    def bind(value: Column, func: Callable[[Column], Column]) -> Column:
        return transform(array(value), func)[0]

    def select_removable(body_marks: Column) -> Column:
        n_non_blank = size(
            F.filter("lines", lambda line: btrim(line, lit(" \t\r")) != "")
        )
        body_bytes = aggregate(
            body_marks["n_bytes"], lit(0), lambda acc, n_bytes: acc + n_bytes
        )
        meets_threshold = (size(body_marks) > 1) & (
            body_bytes >= DUPLICATE_THRESHOLD * octet_length(text)
        )
        is_duplicate = (size("marks") == n_non_blank) | meets_threshold
        return when(is_duplicate, array_except("marks", body_marks)).otherwise(
            col("marks")
        )

    # Binding a value to a lambda argument makes Spark evaluate it once rather than once per array element.
    body_marks = bind(
        array_min("marks.n_uses"),
        lambda min_uses: F.filter("marks", lambda mark: mark.n_uses <= 2 * min_uses),
    )
    return bind(body_marks, select_removable)
