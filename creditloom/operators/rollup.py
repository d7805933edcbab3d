"""Aggregate history tables to one row per key from a declarative specification."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ByteType, FractionalType, ShortType

from creditloom.functions.missing import nan_to_null
from creditloom.functions.sql import Scalar, literal, literal_list, quoted
from creditloom.operators.columns import (
    columns_of_type,
    float_columns,
    to_aliased_columns,
    union_tables,
    with_expressions,
)
from creditloom.operators.distinct import deduplicate_stream

Measures = Mapping[str, Sequence[str]]

ALL_ROWS = "true"

# The mergeable partial aggregates that each function needs. Distinct counts are computed separately.
_PARTIAL_AGGREGATES = {
    "count": ("count",),
    "min": ("min",),
    "max": ("max",),
    "sum": ("sum",),
    "mean": ("sum", "count"),
    "nunique": (),
}
_MERGE_FUNCTIONS = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}


@dataclass(frozen=True)
class Rollup:
    """Computes the same aggregates over several subsets of a table in a single pass.

    ``measures`` maps a column to functions among count, min, max, sum, mean and nunique. ``scopes`` maps a name prefix
    to the SQL condition that selects its rows. Outputs are named ``<prefix><column>_<function>``.

    Aggregates skip NULL and NaN but not infinities. If all values are missing, count, nunique and sum are 0 and the
    rest are NULL. A key with no rows in a scope has NULL in all of that scope's columns, to distinguish missing history
    from zero values. Rows with a NULL key are dropped.

    All aggregates are combined map-side, so a hot key adds only one row per task to the shuffle.
    """

    measures: Measures
    scopes: Mapping[str, str]

    def __post_init__(self) -> None:
        unknown = {function for _, function in self._outputs()} - set(
            _PARTIAL_AGGREGATES
        )
        if unknown:
            raise ValueError(
                f"unknown aggregates {sorted(unknown)}; choose from {sorted(_PARTIAL_AGGREGATES)}"
            )

    def names(self, prefix: str) -> list[str]:
        """Return the output column names for one scope."""
        return [f"{prefix}{column}_{function}" for column, function in self._outputs()]

    def apply(self, df: DataFrame, key: str) -> DataFrame:
        """Aggregate to one row per key. On a stream this is a stateful aggregation, to be written in update mode."""
        df = _prepare_input(df, key)
        if df.isStreaming and self._distinct_columns():
            return self._finish(self._running_totals(df, key), key)
        totals = df.groupBy(quoted(key)).agg(*to_aliased_columns(self._totals()))
        for column in self._distinct_columns():
            totals = totals.join(self._distinct_counts(df, key, column), key, "left")
        return self._finish(totals, key)

    def by_scope(
        self, df: DataFrame, key: str, label_col: str, labels: Sequence[Scalar]
    ) -> DataFrame:
        """Aggregate to one row per key and non-empty scope, identified by ``label_col`` instead of a column prefix."""
        # The key is never NULL, so its count distinguishes an empty scope from one with only missing values.
        with_key_count = Rollup(
            {**self.measures, key: sorted({"count", *self.measures.get(key, ())})},
            self.scopes,
        )
        scope_structs = []
        for prefix, label in zip(self.scopes, labels, strict=True):
            fields = ", ".join(
                f"{quoted(prefix + name)} AS {quoted(name)}"
                for name in with_key_count.names("")
            )
            scope_structs.append(
                f"struct({literal(label)} AS {quoted(label_col)}, {fields})"
            )
        unpivoted = with_key_count.apply(df, key).selectExpr(
            quoted(key), f"inline(array({', '.join(scope_structs)}))"
        )
        return unpivoted.where(f"{quoted(f'{key}_count')} > 0").select(
            *map(quoted, [key, label_col, *self.names("")])
        )

    def partials(self, df: DataFrame, key: str) -> DataFrame:
        """Return partial aggregates per key, which ``merge`` can combine under a coarser key. Supports streaming."""
        if self._distinct_columns():
            raise ValueError("distinct counts cannot be merged across keys")
        return (
            _prepare_input(df, key)
            .groupBy(quoted(key))
            .agg(*to_aliased_columns(self._totals()))
        )

    def merge(self, partials: DataFrame, key: str) -> DataFrame:
        """Merge partial aggregates into one row per key, equivalent to calling ``apply`` on the source rows."""
        merge_aggs = {
            name: f"{_MERGE_FUNCTIONS[function]}({quoted(name)})"
            for prefix in self.scopes
            for name, function, _ in self._total_columns(prefix)
        }
        return self._finish(
            partials.where(f"{quoted(key)} IS NOT NULL")
            .groupBy(quoted(key))
            .agg(*to_aliased_columns(merge_aggs)),
            key,
        )

    def _outputs(self) -> list[tuple[str, str]]:
        return [
            (column, function)
            for column, functions in self.measures.items()
            for function in functions
        ]

    def _distinct_columns(self) -> list[str]:
        return [column for column, function in self._outputs() if function == "nunique"]

    def _total_columns(self, prefix: str) -> Iterator[tuple[str, str, str]]:
        """Yield the name, SQL function and argument of each partial aggregate in a scope."""
        yield f"{prefix}rows", "count", "*"
        for column, function in self._outputs():
            for partial_function in _PARTIAL_AGGREGATES[function]:
                yield f"{prefix}{column}_{partial_function}", partial_function, quoted(
                    column
                )

    def _totals(self, row_filter: str = ALL_ROWS) -> dict[str, str]:
        return {
            name: f"{function}({argument}) FILTER (WHERE {row_filter} AND ({condition}))"
            for prefix, condition in self.scopes.items()
            for name, function, argument in self._total_columns(prefix)
        }

    def _distinct_counts(self, df: DataFrame, key: str, column: str) -> DataFrame:
        """Compute exact distinct counts for all scopes from one shuffle of narrow (key, value) rows.

        Mixing ``count(DISTINCT)`` with the other aggregates would duplicate every row per scope and shuffle all
        partial aggregates twice.
        """
        scope_flags = {
            f"{prefix}{column}_nunique": f"bool_or({condition})"
            for prefix, condition in self.scopes.items()
        }
        distinct_values = df.groupBy(
            quoted(key), *to_aliased_columns(_value=quoted(column))
        ).agg(*to_aliased_columns(scope_flags))
        count_aggs = {
            name: f"count_if({quoted(name)} AND _value IS NOT NULL)"
            for name in scope_flags
        }
        return distinct_values.groupBy(quoted(key)).agg(*to_aliased_columns(count_aggs))

    def _running_totals(self, df: DataFrame, key: str) -> DataFrame:
        """Compute partial aggregates and distinct counts on a stream, using fixed-size state entries.

        The first occurrence of a value in a key and scope emits one marker row, which is counted in the same
        aggregation as the data rows.
        """
        distinct_specs = {
            f"{prefix}{column}_nunique": (column, condition)
            for column in self._distinct_columns()
            for prefix, condition in self.scopes.items()
        }
        streams = [df]
        for column in self._distinct_columns():
            markers = [
                f"if({condition}, {marker_id}, NULL)"
                for marker_id, (source_col, condition) in enumerate(
                    distinct_specs.values()
                )
                if source_col == column
            ]
            values = df.selectExpr(
                quoted(key),
                f"{quoted(column)} AS _value",
                f"explode(array({', '.join(markers)})) AS _mark",
            )
            if column in float_columns(df):
                # State store keys are compared as bytes, where -0.0 differs from 0.0; adding zero normalizes them.
                values = with_expressions(values, {"_value": "_value + 0D"})
            streams.append(deduplicate_stream(values.dropna()).drop("_value"))
        count_aggs = {
            name: f"count_if(_mark = {marker_id})"
            for marker_id, name in enumerate(distinct_specs)
        }
        return (
            union_tables(streams)
            .groupBy(quoted(key))
            .agg(*to_aliased_columns(self._totals("_mark IS NULL") | count_aggs))
        )

    def _finish(self, totals: DataFrame, key: str) -> DataFrame:
        float_cols = set(float_columns(totals))
        output_exprs = [
            f"if({quoted(f'{prefix}rows')} > 0, {_final_aggregate_expr(prefix + column, function, float_cols)}, NULL)"
            f" AS {quoted(f'{prefix}{column}_{function}')}"
            for prefix in self.scopes
            for column, function in self._outputs()
        ]
        return totals.selectExpr(quoted(key), *output_exprs)


def aggregate_by_spec(
    df: DataFrame, key: str, prefix: str, measures: Measures
) -> DataFrame:
    """Aggregate all rows by ``key``, with output columns named ``<prefix><column>_<function>``."""
    return Rollup(measures, {prefix: ALL_ROWS}).apply(df, key)


def pivot_counts(
    df: DataFrame,
    key: str,
    column: str,
    values: Mapping[str, str],
    other: str | None = None,
) -> DataFrame:
    """Count rows per key, pivoting ``column`` into one zero-filled column per entry of ``values`` (name to value).

    Rows with an unlisted or NULL value are counted in ``other`` if it is given, and dropped otherwise. Listing the
    values avoids a pass to discover them and keeps the schema stable when one of them never occurs.
    """
    is_listed = f"{quoted(column)} IN ({literal_list(values.values())})"
    count_aggs = {
        name: f"count_if({quoted(column)} = {literal(value)})"
        for name, value in values.items()
    }
    if other:
        count_aggs[other] = f"count_if(({is_listed}) IS NOT TRUE)"
    else:
        df = df.where(is_listed)
    return (
        df.where(f"{quoted(key)} IS NOT NULL")
        .groupBy(quoted(key))
        .agg(*to_aliased_columns(count_aggs))
    )


def _prepare_input(df: DataFrame, key: str) -> DataFrame:
    casts = {
        name: nan_to_null(f"double({quoted(name)})")
        for name in columns_of_type(df, FractionalType)
    }
    casts |= {
        name: f"int({quoted(name)})"
        for name in columns_of_type(df, ByteType, ShortType)
    }
    casts.pop(key, None)
    return with_expressions(df.where(f"{quoted(key)} IS NOT NULL"), casts)


def _final_aggregate_expr(base_name: str, function: str, float_cols: set[str]) -> str:
    sum_col = quoted(f"{base_name}_sum")
    if function == "mean":
        return nan_to_null(f"try_divide({sum_col}, {quoted(f'{base_name}_count')})")
    if function == "sum":
        return (
            nan_to_null(f"coalesce({sum_col}, 0)")
            if f"{base_name}_sum" in float_cols
            else f"coalesce({sum_col}, 0)"
        )
    return quoted(f"{base_name}_{function}")
