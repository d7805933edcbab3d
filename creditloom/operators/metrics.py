"""Exact binary classification metrics for groups of any size.

Rows are first counted per distinct value, so ties are handled together and a frequent value becomes a single row.
The label is 1 for a bad row and 0 for a good one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData

from creditloom.functions.flags import flag
from creditloom.functions.missing import nan_to_null
from creditloom.functions.sql import quoted
from creditloom.operators.columns import to_aliased_columns, with_expressions
from creditloom.operators.ordering import running_totals

_BAND_AGGREGATES = {
    "n_rows": "count(*)",
    "n_bad": "count_if(is_bad)",
    "min_score": "min(value)",
    "max_score": "max(value)",
    "default_rate": "count_if(is_bad) / count(*)",
}


def class_counts(
    df: DataFrame, groups: Sequence[str], score: str, label: str
) -> DataFrame:
    """Return ``n_bad`` and ``n_good`` per group and distinct non-missing ``value`` of the expression ``score``."""
    scored = df.selectExpr(
        *groups,
        f"{nan_to_null(f'double({score})')} AS value",
        f"{quoted(label)} AS _label",
    )
    return (
        scored.where("value IS NOT NULL")
        .groupBy(*groups, "value")
        .agg(
            *to_aliased_columns(
                n_bad="count_if(_label = 1)", n_good="count_if(_label = 0)"
            )
        )
    )


def roc_auc(
    counts: DataFrame, groups: Sequence[str], sum_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``n_bad``, ``n_good``, ``auc`` and the sum of each of ``sum_exprs`` per group of ``class_counts``.

    The AUC is the fraction of (bad, good) pairs in which the bad row has the higher value, with ties counting half;
    it is NULL if a class is absent. Pairs are counted without a cross join. The values are range-partitioned: pairs
    within a partition come from a running count, and pairs across partitions from the partition totals.
    """
    sum_exprs = sum_exprs or {}
    total_aggs = {name: f"sum({name})" for name in ("n_bad", "n_good", *sum_exprs)}
    partitioned = with_expressions(
        counts.repartitionByRange(*groups, "value"),
        {"_slice": "spark_partition_id()", **sum_exprs},
    )
    within_partition_pairs = f"double(n_bad) * ({_cumulative_good_expr([*groups, '_slice'], 'value')} - n_good / 2)"
    partition_totals = (
        with_expressions(partitioned, {"_pairs": within_partition_pairs})
        .groupBy(*groups, "_slice")
        .agg(*to_aliased_columns(total_aggs, _pairs="sum(_pairs)"))
    )
    cross_partition_pairs = (
        f"double(n_bad) * ({_cumulative_good_expr(groups, '_slice')} - n_good)"
    )
    return (
        with_expressions(
            partition_totals, {"_pairs": f"_pairs + {cross_partition_pairs}"}
        )
        .groupBy(*groups)
        .agg(
            *to_aliased_columns(
                total_aggs,
                auc="try_divide(sum(_pairs), double(sum(n_bad)) * sum(n_good))",
            )
        )
    )


def roc_points(counts: DataFrame) -> DataFrame:
    """Return the ROC curve of ungrouped ``class_counts``, treating rows at or below each cutoff as rejected."""
    return running_totals(
        counts, [], ["value"], {"bad": "n_bad", "good": "n_good"}
    ).selectExpr(
        "value AS cutoff",
        "bad_so_far AS n_bad",
        "good_so_far AS n_good",
        "try_divide(bad_so_far, bad_total) AS true_positive_rate",
        "try_divide(good_so_far, good_total) AS false_positive_rate",
    )


def score_bands(
    df: DataFrame, key: str, score: str, label: str, n_bands: int = 10
) -> DataFrame:
    """Return the default rate of equal-frequency bands, ordered by ascending score with ties broken by key."""
    capture_rate = "try_divide(max(bad_so_far), max(bad_total))"
    return _group_by_score_band(df, key, score, label, n_bands).agg(
        *to_aliased_columns(_BAND_AGGREGATES, captured_share=capture_rate)
    )


def calibration_bands(
    df: DataFrame, key: str, score: str, label: str, n_bands: int = 10
) -> DataFrame:
    """Return calibration metrics for the bands of ``score_bands``, treating scores as default probabilities.

    ``mean_score`` should be close to ``default_rate``. ``z_score`` is the observed minus the expected number of bad
    rows in standard deviations, and NULL if the variance is zero. ``brier_score`` is the mean squared error.
    """
    calibration_aggs = {
        "mean_score": "avg(value)",
        "z_score": "try_divide(count_if(is_bad) - sum(value), sqrt(sum(value * (1 - value))))",
        "brier_score": "avg(pow(value - int(is_bad), 2))",
    }
    return _group_by_score_band(df, key, score, label, n_bands).agg(
        *to_aliased_columns(_BAND_AGGREGATES | calibration_aggs)
    )


def class_bands(
    df: DataFrame, groups: Sequence[str], label: str, n_bands: int = 10
) -> DataFrame:
    """Bin each group's ``value`` into roughly equal-frequency bands and count the good and bad rows in each.

    Tied values all go in the band of their first row, so band numbers can have gaps. Missing values go in band 0.
    """
    counts = df.groupBy(*groups, *to_aliased_columns(value=nan_to_null("value"))).agg(
        *to_aliased_columns(
            n_good=f"count_if({quoted(label)} = 0)",
            n_bad=f"count_if({quoted(label)} = 1)",
        )
    )
    sum_exprs = {
        "present": "if(value IS NULL, 0, n_good + n_bad)",
        "good": "n_good",
        "bad": "n_bad",
    }
    band_expr = f"if(value IS NULL, 0, int({n_bands} * (present_so_far - n_good - n_bad) DIV present_total) + 1)"
    return (
        running_totals(counts, groups, ["value"], sum_exprs)
        .groupBy(*groups, *to_aliased_columns(band=band_expr))
        .agg(
            *to_aliased_columns(
                min_value="min(value)",
                max_value="max(value)",
                n_good="sum(n_good)",
                n_bad="sum(n_bad)",
                good_share="try_divide(sum(n_good), max(good_total))",
                bad_share="try_divide(sum(n_bad), max(bad_total))",
                default_rate="sum(n_bad) / sum(n_good + n_bad)",
            )
        )
    )


def compare_distributions(
    df: DataFrame, groups: Sequence[str], in_first: str, n_slices: int | None = None
) -> DataFrame:
    """Compare the distribution of ``value`` between rows that match the condition ``in_first`` and the rest.

    Returns, per group, ``n_first`` and ``n_second`` (non-missing counts), ``null_share_first``, ``null_share_second``
    and ``max_gap``, the two-sample Kolmogorov-Smirnov statistic, which is NULL if either sample has no values.
    See ``running_totals`` for ``n_slices``.
    """
    counts = df.groupBy(*groups, *to_aliased_columns(value=nan_to_null("value"))).agg(
        *to_aliased_columns(
            rows_first=f"count_if({in_first})",
            rows_second=f"count_if(NOT ({in_first}))",
        )
    )
    non_null_counts = {
        sample: f"if(value IS NULL, 0, rows_{sample})" for sample in ("first", "second")
    }
    return (
        running_totals(counts, groups, ["value"], non_null_counts, n_slices)
        .groupBy(*groups)
        .agg(
            *to_aliased_columns(
                n_first="max(first_total)",
                n_second="max(second_total)",
                null_share_first="try_divide(sum(rows_first) - max(first_total), sum(rows_first))",
                null_share_second="try_divide(sum(rows_second) - max(second_total), sum(rows_second))",
                max_gap="max(abs(try_divide(first_so_far, first_total) - try_divide(second_so_far, second_total)))",
            )
        )
    )


def _group_by_score_band(
    df: DataFrame, key: str, score: str, label: str, n_bands: int
) -> GroupedData:
    scored = df.selectExpr(
        f"{quoted(key)} AS id",
        f"{nan_to_null(f'double({score})')} AS value",
        f"{quoted(label)} = 1 AS is_bad",
    )
    sum_exprs = {"rows": "1", "bad": flag("is_bad")}
    ranked = running_totals(
        scored.where("value IS NOT NULL"), [], ["value", "id"], sum_exprs
    )
    return ranked.groupBy(
        *to_aliased_columns(
            band=f"int({n_bands} * (rows_so_far - 1) DIV rows_total) + 1"
        )
    )


def _cumulative_good_expr(partition_by: Sequence[str], order_by: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"sum(n_good) OVER ({partition_clause} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
