"""Read and write CSV files with headers. Reads match types by column name, and writes preserve strings exactly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions import csv_text
from creditloom.functions.csv_text import MISSING_TOKENS
from creditloom.functions.sql import literal, literal_list, quoted
from creditloom.operators.columns import melt, to_aliased_columns, with_expressions
from creditloom.sources.csv_records import read_records
from creditloom.sources.schemas import APPLICANT_KEY, TARGET

FIELD_KINDS = ("missing", "integer", "decimal", "text")

# RFC 4180: embedded quotes are doubled, backslashes are literal, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a CSV file with a header, or a folder of files with the same header. Column names are lower-cased.

    See ``read_fields`` for the format and ``cast_columns`` for type handling.
    """
    return cast_columns(read_fields(spark, path), types, missing_tokens)


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read an RFC 4180 source as string columns named after its lower-cased header. Files are always read in splits.

    Records may end in any mix of LF and CRLF. Empty records are skipped, but no others are dropped: an unclosed quote,
    a quote inside an unquoted field or a wrong field count fails the read with an error that names the file.

    If a quick initial scan finds that every line is a complete record, Spark's built-in CSV reader is used.
    """
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    header_schema = reader.csv(path).schema
    columns = [name.lower() for name in header_schema.names]
    if (
        spark.read.text(path)
        .where(f"NOT {csv_text.is_well_formed_record('value')}")
        .isEmpty()
    ):
        return reader.csv(path, schema=header_schema).toDF(*columns)

    def build_error_expr(message: str) -> str:
        return (
            f"raise_error(concat(file, ', line ', line_no, {literal(f': {message}')}))"
        )

    records = read_records(spark, path).where("record != '' OR line_no = 1")
    # Wrapping the split in a generator stops Spark from re-evaluating it for each reference to the fields.
    fields_df = records.selectExpr(
        "file",
        "line_no",
        f"explode_outer(array({csv_text.split_fields('record')})) AS fields",
    )
    is_data_row = f"""CASE
        WHEN fields IS NULL THEN {build_error_expr("MALFORMED record with a stray or unclosed quote")}
        WHEN line_no > 1 AND size(fields) = {len(columns)} THEN true
        WHEN line_no > 1 THEN {build_error_expr(f"MALFORMED record that does not have {len(columns)} fields")}
        WHEN forall(zip_with(fields, array({literal_list(columns)}), (found, name) -> lower(found) IN (name, '')), x -> x)
            THEN false
        ELSE {build_error_expr("the header differs from that of the first file, or repeats a name")}
    END"""
    return fields_df.where(is_data_row).selectExpr(
        *(
            f"get(fields, {index}) AS {quoted(name)}"
            for index, name in enumerate(columns)
        )
    )


def cast_columns(
    raw_df: DataFrame,
    types: Mapping[str, str] | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Cast string columns to their declared ``types``, matched by name. A value that cannot be cast raises an error.

    Undeclared columns are kept and inferred as bigint, double or string, which costs an extra pass over the data.
    """
    declared_types = {
        name.lower(): data_type for name, data_type in (types or {}).items()
    }
    resolved_types = declared_types | infer_types(
        raw_df,
        [name for name in raw_df.columns if name not in declared_types],
        missing_tokens,
    )
    # In a single projection, Spark would re-parse a number on each use and generate a method too large for the JVM.
    aliases = {f"_field_{index}": name for index, name in enumerate(raw_df.columns)}
    normalized_df = raw_df.selectExpr(
        *(
            f"{_null_if_missing_expr(name, missing_tokens)} AS {alias}"
            for alias, name in aliases.items()
        )
    )
    cast_exprs = {
        f"{alias}_cast": f"try_cast({alias} AS {resolved_types[name]})"
        for alias, name in aliases.items()
    }
    output_exprs = (
        _strict_cast_expr(name, alias, f"{alias}_cast", resolved_types[name])
        for alias, name in aliases.items()
    )
    return with_expressions(normalized_df, cast_exprs).selectExpr(*output_exprs)


def infer_types(
    raw_df: DataFrame, columns: Sequence[str], missing_tokens: Sequence[str]
) -> dict[str, str]:
    """Infer the narrowest type that holds every value in each of the given string columns."""
    if not columns:
        return {}
    kind_expr = csv_text.classify_field(
        "value", csv_text.parse_losslessly, missing_tokens
    )
    kinds_df = melt(raw_df, columns, data_type="string").selectExpr(
        "column_name", f"{kind_expr} AS kind"
    )
    inferred_types = {
        row.column_name: row.inferred_type
        for row in profile_field_types(kinds_df).collect()
    }
    return {name: inferred_types.get(name, "double") for name in columns}


def profile_field_types(
    kinds_df: DataFrame, weight: str = "1", **extra_aggs: str
) -> DataFrame:
    """Compute any ``extra_aggs``, the field count for each ``kind`` and the ``inferred_type`` per ``column_name``."""
    kind_aggs = {
        f"n_{kind}": f"sum(if(kind = '{kind}', {weight}, 0))" for kind in FIELD_KINDS
    }
    counts = kinds_df.groupBy("column_name").agg(
        *to_aliased_columns(extra_aggs | kind_aggs)
    )
    return with_expressions(
        counts,
        {
            "inferred_type": csv_text.infer_narrowest_type(
                "n_integer", "n_decimal", "n_text"
            )
        },
    )


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write CSV files with headers to a new folder. ``single_file`` sends all rows through one task, so it is opt-in."""
    (df.repartition(1) if single_file else df).write.options(**_CSV_OPTIONS).csv(
        path, mode="errorifexists"
    )


def write_score_file(
    scores: DataFrame, path: str, *, single_file: bool = False
) -> None:
    """Write each applicant's ``score`` as CSV with the header ``SK_ID_CURR,TARGET``."""
    write_csv(
        scores.select(APPLICANT_KEY, "score").toDF(
            APPLICANT_KEY.upper(), TARGET.upper()
        ),
        path,
        single_file=single_file,
    )


def _null_if_missing_expr(name: str, missing_tokens: Sequence[str]) -> str:
    return (
        f"if({csv_text.is_missing(quoted(name), missing_tokens)}, NULL, {quoted(name)})"
    )


def _strict_cast_expr(
    name: str, raw_column: str, cast_column: str, data_type: str
) -> str:
    error_expr = f"raise_error(concat({literal(f'column {name} is declared {data_type} but holds: ')}, {raw_column}))"
    value_expr = f"coalesce({csv_text.checked_cast(raw_column, cast_column, data_type)}, {error_expr})"
    return f"if({raw_column} IS NULL, NULL, {value_expr}) AS {quoted(name)}"
