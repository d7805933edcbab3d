"""Distribution statistics for histograms, density curves, box plots and violin plots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from creditloom.functions.missing import is_finite
from creditloom.operators.columns import to_aliased_columns, with_expressions
from creditloom.operators.joins import join_null_safe, materialize_summary
from creditloom.operators.ordering import (
    running_totals_from_slices,
    materialize_range_slices,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_LOW_FENCE = "q1 - 1.5D * (q3 - q1)"
_HIGH_FENCE = "q3 + 1.5D * (q3 - q1)"

MAX_DENSITY_BINS = 50
NEGLIGIBLE_DENSITY = 1e-200

# Beyond this many bandwidths the Gaussian kernel underflows to exactly 0 in double arithmetic.
_KERNEL_CUTOFF_BANDWIDTHS = 39

# Scott's rule.
_BANDWIDTH = "std * pow(n, -0.2D)"


@dataclass(frozen=True)
class Distribution:
    """Per-group distribution of the finite numbers in the ``value`` column, reusable across charts.

    ``values`` has the group columns, ``value`` and its ``weight``. ``summary`` has one row per group with ``n``,
    ``lo``, ``hi``, ``std`` and, unless built by ``moments``, the quartiles. Each chart needs one more aggregation over
    the values joined to the summary. Groups without finite values have no rows.
    """

    values: DataFrame
    summary: DataFrame
    groups: Sequence[str]
    few_groups: bool

    @classmethod
    def exact(cls, df: DataFrame, groups: Sequence[str]) -> Distribution:
        """Build with exact, linearly interpolated quartiles from a distributed running count over distinct values."""
        counts = (
            df.where(is_finite("value"))
            .groupBy(*groups, "value")
            .agg(*to_aliased_columns(weight="count(*)"))
        )
        slices = materialize_range_slices(counts, groups, ["value"])
        cumulative = running_totals_from_slices(
            slices, ["value"], {"rows": "weight", "mass": "weight * value"}
        )
        summary = cumulative.groupBy(*groups).agg(
            *to_aliased_columns(
                n="sum(weight)",
                lo="min(value)",
                hi="max(value)",
                std="sqrt(try_divide(sum(weight * pow(value - mass_total / rows_total, 2)), sum(weight) - 1))",
                **{
                    name: _interpolated_quantile_expr(probability)
                    for name, probability in QUARTILES.items()
                },
            )
        )
        return cls._pinned(slices.select(*counts.columns), summary, groups)

    @classmethod
    def sketched(
        cls, df: DataFrame, groups: Sequence[str], accuracy: int = 10_000
    ) -> Distribution:
        """Build with approximate quartiles (relative rank error at most ``1 / accuracy``), without shuffling values."""
        probabilities = ", ".join(map(str, QUARTILES.values()))
        sketch = f"percentile_approx(value, array({probabilities}), {accuracy})"
        return cls.moments(
            df,
            groups,
            **{name: f"{sketch}[{index}]" for index, name in enumerate(QUARTILES)},
        )

    @classmethod
    def moments(
        cls, df: DataFrame, groups: Sequence[str], **extra_aggs: str
    ) -> Distribution:
        """Build without quartiles, which ``histogram`` and ``kernel_density`` do not need. Values are not shuffled."""
        values = df.where(is_finite("value")).selectExpr(
            *groups, "value", "1L AS weight"
        )
        summary = values.groupBy(*groups).agg(
            *to_aliased_columns(
                n="count(*)",
                lo="min(value)",
                hi="max(value)",
                std="stddev_samp(value)",
                **extra_aggs,
            )
        )
        return cls._pinned(values, summary, groups)

    @classmethod
    def _pinned(
        cls, values: DataFrame, summary: DataFrame, groups: Sequence[str]
    ) -> Distribution:
        materialized = materialize_summary(summary)
        return cls(values, materialized, groups, few_groups=materialized.isLocal())

    def where(self, condition: str) -> Distribution:
        """Filter the groups by a SQL condition on the group columns."""
        return replace(
            self,
            values=self.values.where(condition),
            summary=self.summary.where(condition),
        )

    def histogram(self, bins: int | str = 10) -> DataFrame:
        """Return equal-width bins with ``bin_no``, ``bin_low``, ``bin_high``, ``n_rows`` and ``density``.

        Bins span the minimum to the maximum, inclusive, and empty bins are kept. If all values are equal, the range is
        widened by 0.5 on each side. ``bins`` is a number or a SQL expression over the summary.
        """
        ranges = self.summary.selectExpr(
            *self.groups,
            "n",
            f"int({bins}) AS k",
            "if(lo = hi, lo - 0.5D, lo) AS low",
            "if(lo = hi, (hi + 0.5D) - (lo - 0.5D), hi - lo) AS span",
        )
        bin_counts = (
            self._beside(ranges)
            .groupBy(
                *self.groups,
                *to_aliased_columns(
                    bin_no="int(least(k - 1, floor(try_divide(k * (value - low), span))))"
                ),
            )
            .agg(*to_aliased_columns(found="sum(weight)"))
        )
        all_bins = ranges.selectExpr("*", "explode(sequence(0, k - 1)) AS bin_no")
        return join_null_safe(
            all_bins, bin_counts, [*self.groups, "bin_no"], "left"
        ).selectExpr(
            *self.groups,
            "bin_no",
            "low + bin_no * span / k AS bin_low",
            "low + (bin_no + 1) * span / k AS bin_high",
            "coalesce(found, 0) AS n_rows",
            "try_divide(coalesce(found, 0), n * (span / k)) AS density",
        )

    def density_histogram(self) -> DataFrame:
        """Return a histogram binned by the Freedman-Diaconis rule, or by the square-root rule if the IQR is zero."""
        freedman_diaconis_bins = (
            "ceil(try_divide(hi - lo, 2 * (q3 - q1) * pow(n, -1D / 3)))"
        )
        return self.histogram(
            f"least({MAX_DENSITY_BINS}, coalesce({freedman_diaconis_bins}, floor(sqrt(n))))"
        )

    def kernel_density(self, points: int = 200, overhang: float = 3) -> DataFrame:
        """Return the Gaussian KDE on a uniform grid: ``point_no``, ``x``, ``density``, ``bandwidth`` and ``n``.

        The grid extends ``overhang`` bandwidths past the data. Each kernel is evaluated only at points within its
        cutoff and summed before the shuffle. Groups with fewer than two distinct values have no curve.
        """
        grids = self._bandwidths().selectExpr(
            *self.groups,
            "n",
            "bandwidth",
            f"lo - {overhang} * bandwidth AS start",
            f"(hi - lo + 2 * {overhang} * bandwidth) / {points - 1} AS step",
        )
        first_point = f"int(greatest(0, floor((value - {_KERNEL_CUTOFF_BANDWIDTHS} * bandwidth - start) / step)))"
        last_point = f"int(least({points - 1}, ceil((value + {_KERNEL_CUTOFF_BANDWIDTHS} * bandwidth - start) / step)))"
        distance = "((start + point_no * step - value) / bandwidth)"
        kernel_sums = (
            self._beside(grids)
            .selectExpr(
                "*", f"explode(sequence({first_point}, {last_point})) AS point_no"
            )
            .groupBy(*self.groups, "point_no")
            .agg(
                *to_aliased_columns(
                    kernels=f"sum(weight * exp(-{distance} * {distance} / 2))"
                )
            )
        )
        all_points = grids.selectExpr(
            "*", f"explode(sequence(0, {points - 1})) AS point_no"
        )
        density = "kernels / (n * bandwidth * sqrt(2 * pi()))"
        return join_null_safe(
            all_points, kernel_sums, [*self.groups, "point_no"], "left"
        ).selectExpr(
            *self.groups,
            "point_no",
            "start + point_no * step AS x",
            f"if({density} >= {NEGLIGIBLE_DENSITY}, {density}, 0D) AS density",
            "bandwidth",
            "n",
        )

    def with_ties_counted(self) -> Distribution:
        """Aggregate equal values into one weighted row, so ``kernel_density`` evaluates each distinct value once."""
        return replace(
            self,
            values=self.values.groupBy(*self.groups, "value").agg(
                *to_aliased_columns(weight="sum(weight)")
            ),
        )

    def coarsened(self, bins_per_bandwidth: int = 64) -> Distribution:
        """Bin the values and replace each bin with its weighted mean, to speed up ``kernel_density`` on large inputs.

        At z bandwidths away, a bin's kernel has a relative error of up to ``|z*z - 1| / (8 * bins_per_bandwidth**2)``.
        """
        centroids = (
            self._beside(self._bandwidths())
            .groupBy(
                *self.groups,
                *to_aliased_columns(
                    cell=f"floor((value - lo) / bandwidth * {bins_per_bandwidth})"
                ),
            )
            .agg(
                *to_aliased_columns(
                    centre="sum(weight * value) / sum(weight)", mass="sum(weight)"
                )
            )
        )
        return replace(
            self,
            values=centroids.selectExpr(
                *self.groups, "centre AS value", "mass AS weight"
            ),
        )

    def box(self) -> DataFrame:
        """Return ``n``, the quartiles, the whiskers (furthest values within 1.5 IQR of them) and outlier counts."""
        within_fences = f"value BETWEEN {_LOW_FENCE} AND {_HIGH_FENCE}"
        return (
            self._beside(self.summary)
            .groupBy(*self.groups, "n", *QUARTILES)
            .agg(
                *to_aliased_columns(
                    whisker_low=f"min(value) FILTER (WHERE {within_fences})",
                    whisker_high=f"max(value) FILTER (WHERE {within_fences})",
                    n_low=f"sum(if(value < {_LOW_FENCE}, weight, 0))",
                    n_high=f"sum(if(value > {_HIGH_FENCE}, weight, 0))",
                )
            )
        )

    def outliers(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` outside the 1.5 IQR fences, with the ``side`` and the ``fence`` they exceed."""
        joined = replace(self, values=df.where(is_finite("value")))._beside(
            self.summary
        )
        return joined.where(
            f"value NOT BETWEEN {_LOW_FENCE} AND {_HIGH_FENCE}"
        ).selectExpr(
            *df.columns,
            "if(value < q1, 'low', 'high') AS side",
            f"if(value < q1, {_LOW_FENCE}, {_HIGH_FENCE}) AS fence",
        )

    def violin_curve(self) -> DataFrame:
        """Return the violin plot outline: the KDE on 100 points extending two bandwidths past the data."""
        return self.kernel_density(points=100, overhang=2)

    def violin(self) -> DataFrame:
        """Return the points of ``violin_curve`` joined to the quartiles and whiskers of their group."""
        box_stats = self.box().drop("n", "n_low", "n_high")
        return join_null_safe(
            self.violin_curve().drop("bandwidth"), box_stats, self.groups
        )

    def _bandwidths(self) -> DataFrame:
        non_constant_groups = self.summary.where(
            f"lo < hi AND std > 0 AND {is_finite('std')}"
        )
        return with_expressions(non_constant_groups, {"bandwidth": _BANDWIDTH})

    def _beside(self, group_stats: DataFrame) -> DataFrame:
        return join_null_safe(
            self.values,
            broadcast(group_stats) if self.few_groups else group_stats,
            self.groups,
        )


def _interpolated_quantile_expr(probability: float) -> str:
    """Build the SQL aggregate for the quantile at position ``probability * (n - 1)``, using running counts."""
    position = f"{probability}D * (rows_total - 1)"
    lower, upper = (
        f"min(value) FILTER (WHERE rows_so_far > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
