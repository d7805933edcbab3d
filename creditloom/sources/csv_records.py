"""A parallel reader for CSV files with multiline quoted fields.

Spark's built-in reader needs one task per file for multiline CSV. This module reads the files as lines, in splits. In
valid CSV, a line with an odd number of quotes opens a multiline record and the next such line closes it, so only those
few lines need to be sorted, and only the lines between them need to be grouped and concatenated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.columns import to_aliased_columns
from creditloom.sources.workspace import materialize

# A record with more lines than this is assumed to be caused by two stray quotes, and fails the read.
MAX_RECORD_LINES = 1_000_000


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` with its ``file`` and 1-based starting ``line_no``. An unclosed quote raises an error.

    Records may end in any mix of LF and CRLF. Line breaks inside a record are preserved.
    """
    lines = _read_numbered_lines(spark, path)
    spans = _find_multiline_spans(lines)
    span_lines = spans.selectExpr(
        "file", "explode(sequence(first, last)) AS line_no", "first"
    )
    concat_expr = (
        "array_join(sort_array(collect_list(struct(line_no, value))).value, '\\n')"
    )
    multiline_df = (
        lines.join(span_lines, ["file", "line_no"])
        .groupBy("file", "first")
        .agg(*to_aliased_columns(value=concat_expr))
    )
    single_line_df = lines.join(span_lines, ["file", "line_no"], "left_anti").select(
        "file", "line_no", "value"
    )
    record_expr = (
        "if(endswith(value, '\\r'), left(value, length(value) - 1), value) AS record"
    )
    return single_line_df.union(multiline_df).selectExpr("file", "line_no", record_expr)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its ``line_no`` and ``odd_before``, the count of odd-quote lines in the file's earlier splits.

    Lines are materialized with their position in the split, because another scan might split the files differently.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS is_odd""",
        "value",
    )
    lines = materialize(lines, "csv_lines")
    running_window = "OVER (PARTITION BY file ORDER BY split)"
    split_aggs = to_aliased_columns(
        n_lines="count(*)", n_odd="count_if(is_odd)", last_place="max(place)"
    )
    offset_exprs = (
        f"sum(n_lines) {running_window} - last_place AS shift",
        f"sum(n_odd) {running_window} - n_odd AS odd_before",
    )
    split_offsets = materialize(
        lines.groupBy("file", "split")
        .agg(*split_aggs)
        .selectExpr("file", "split", *offset_exprs),
        "csv_splits",
    )
    return lines.join(split_offsets, ["file", "split"]).selectExpr(
        "*", "place + shift AS line_no"
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line number of each multiline record."""
    span_expr = "(odd_before + row_number() OVER (PARTITION BY file, split ORDER BY line_no) - 1) DIV 2 AS span"
    odd_quote_lines = lines.where("is_odd").selectExpr("file", "line_no", span_expr)
    spans = materialize(
        odd_quote_lines.groupBy("file", "span").agg(
            *to_aliased_columns(first="min(line_no)", last="max(line_no)")
        ),
        "csv_spans",
    )
    if unclosed := spans.where(
        f"first = last OR last - first >= {MAX_RECORD_LINES}"
    ).first():
        raise ValueError(
            f"{unclosed.file}: a quote on or before line {unclosed['first']} is never closed"
        )
    return spans
