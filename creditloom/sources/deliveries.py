"""Parse and load raw CSV deliveries: tables with one whole file per row, in ``file_id`` and ``csv_text``.

Each file has its own header, so files are exploded into lines and fields are mapped to columns by header name. Lines
end in LF or CRLF and are numbered from 1, counting the header and empty lines. Fields may be quoted, but may not span
lines. All parsing runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.csv_text import (
    INTEGER_TYPES,
    classify_field,
    is_missing,
    parse_exactly,
    split_fields,
)
from creditloom.functions.sql import literal, quoted
from creditloom.operators.columns import to_aliased_columns, with_expressions
from creditloom.sources import files
from creditloom.sources.csv_files import profile_field_types
from creditloom.sources.journal import Journal

_LINES = "split(csv_text, " + literal(r"\r?\n") + ")"
_HEADER_LINE = "split(csv_text, " + literal(r"\r?\n") + ", 2)[0]"


def parse_lines(deliveries: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse each data line into ``file_id``, ``line_no``, typed values, the raw ``line`` and its ``problem``, if any.

    Header names are matched to ``types`` regardless of case and order. Unknown names and later duplicates are ignored,
    and absent columns are NULL. A line is invalid if its quoting is malformed, its field count differs from the
    header's, a number does not fit its type, or an integer is missing.
    """
    aliases = {name: f"_text_{index}" for index, name in enumerate(types)}
    position_exprs = ", ".join(
        f"int(array_position(header, {literal(name)})) - 1" for name in types
    )
    lines = _parse_data_lines(
        deliveries, n_fields="size(header)", positions=f"array({position_exprs})"
    )
    raw_df = with_expressions(
        lines,
        {
            alias: f"get(fields, positions[{i}])"
            for i, alias in enumerate(aliases.values())
        },
    )
    cast_exprs = {
        name: f"if({is_missing(alias)}, NULL, {parse_exactly(alias, types[name])})"
        for name, alias in aliases.items()
    }
    typed_df = with_expressions(raw_df, cast_exprs)

    error_rules = {
        "fields IS NULL": "broken quoting",
        "NOT (size(fields) <=> n_fields)": "wrong number of fields",
    }
    for name, data_type in types.items():
        if data_type in INTEGER_TYPES:
            error_rules[f"{quoted(name)} IS NULL"] = (
                f"{name} is missing or not a valid {data_type}"
            )
        elif data_type != "string":
            error_rules[
                f"{quoted(name)} IS NULL AND NOT {is_missing(aliases[name])}"
            ] = f"{name} is not a valid {data_type}"
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(message)}"
        for condition, message in error_rules.items()
    )
    return typed_df.selectExpr(
        "file_id",
        "line_no",
        *map(quoted, types),
        "line",
        f"CASE {when_clauses} END AS problem",
    )


def validate(deliveries: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Report each file's valid and invalid line counts, first invalid line, and whether a strict load would accept it."""
    counts = (
        parse_lines(deliveries, types)
        .groupBy("file_id")
        .agg(
            *to_aliased_columns(
                n_good="count_if(problem IS NULL)",
                n_bad="count(problem)",
                first_bad_line="min(line_no) FILTER (WHERE problem IS NOT NULL)",
            )
        )
    )
    file_stats = (
        deliveries.select("file_id")
        .join(counts, "file_id", "left")
        .fillna(0, ["n_good", "n_bad"])
    )
    return with_expressions(file_stats, {"loadable": "n_bad = 0"})


def infer_types(deliveries: DataFrame) -> DataFrame:
    """Infer each header column's type from well-formed lines, along with its file count and field counts by kind."""
    lines = _parse_data_lines(deliveries, n_fields="size(header)")
    fields_df = lines.selectExpr(
        "file_id",
        "posexplode(if(size(fields) = n_fields, fields, NULL)) AS (place, text)",
    )
    kind_counts = fields_df.groupBy(
        "file_id",
        "place",
        *to_aliased_columns(kind=classify_field("text", parse_exactly)),
    ).agg(*to_aliased_columns(n="count(*)"))
    header_df = _with_header(deliveries).selectExpr(
        "file_id", "posexplode(header) AS (place, column_name)"
    )
    # Count header occurrences as an extra kind, so that columns with no data fields still appear in the result.
    header_counts = (
        header_df.drop("place")
        .distinct()
        .selectExpr("column_name", "'header' AS kind", "1L AS n")
    )
    all_counts = (
        kind_counts.join(header_df, ["file_id", "place"])
        .select(header_counts.columns)
        .union(header_counts)
    )
    return profile_field_types(
        all_counts, weight="n", n_files="count_if(kind = 'header')"
    )


class DeliveryStore:
    """Loads each delivered file exactly once, routing valid lines to a typed table and invalid lines to quarantine."""

    def __init__(
        self, spark: SparkSession, folder: str, types: Mapping[str, str]
    ) -> None:
        self._journal = Journal(spark, folder)
        self._types = types

    def load(self, deliveries: DataFrame) -> None:
        """Parse the files not yet loaded in a single pass, and commit their lines and file IDs atomically."""
        new_files = deliveries.join(
            self._journal.read("files", "file_id bigint"), "file_id", "left_anti"
        )
        if new_files.isEmpty():
            return
        routing_exprs = {
            "line": "if(problem IS NULL, NULL, line)",
            "outcome": "if(problem IS NULL, 'typed', 'quarantine')",
        }
        lines = with_expressions(parse_lines(new_files, self._types), routing_exprs)
        with self._journal.writing("load") as path:
            lines.write.partitionBy("outcome").parquet(files.join_path(path, "lines"))
            new_files.drop("csv_text").write.parquet(files.join_path(path, "files"))

    def version(self) -> int:
        """Return the current version, which starts at 0 and increases with each load."""
        return self._journal.version()

    def typed_rows(self, since: int = 0) -> DataFrame:
        """Return the valid lines loaded after version ``since``, as ``file_id``, ``line_no`` and the typed values."""
        columns_ddl = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self._types.items()
        )
        return self._journal.read(
            "lines/outcome=typed", f"file_id bigint, line_no int, {columns_ddl}", since
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid lines from all loads, with their raw text and error message."""
        schema = "file_id bigint, line_no int, line string, problem string"
        return self._journal.read("lines/outcome=quarantine", schema)


def _with_header(deliveries: DataFrame) -> DataFrame:
    """Add ``header``, the lower-cased column names from line 1, or NULL if that line is empty or has malformed quoting."""
    first_line_df = deliveries.selectExpr(
        "file_id", "csv_text", f"lower({_HEADER_LINE}) AS first_line"
    )
    return first_line_df.selectExpr(
        "file_id",
        "csv_text",
        f"if(first_line = '', NULL, {split_fields('first_line')}) AS header",
    )


def _parse_data_lines(deliveries: DataFrame, **header_exprs: str) -> DataFrame:
    """Split non-empty data lines into ``fields``, adding ``header_exprs`` evaluated once per file from ``header``.

    Lines are repartitioned before parsing, so that one very large file does not cause a straggler task.
    """
    files_df = _with_header(deliveries).select(
        "file_id", "csv_text", *to_aliased_columns(header_exprs)
    )
    lines = files_df.selectExpr(
        "file_id", *header_exprs, f"posexplode({_LINES}) AS (position, line)"
    )
    repartitioned_df = lines.where("position > 0 AND line != ''").repartition(
        "file_id", "position"
    )
    return repartitioned_df.selectExpr(
        "*", "position + 1 AS line_no", f"{split_fields('line')} AS fields"
    )
