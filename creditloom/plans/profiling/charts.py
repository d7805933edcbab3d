"""Exact chart data for the labelled applications. Missing and infinite values are ignored throughout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.matrix import get_feature_names
from creditloom.functions.sql import literal, literal_list
from creditloom.operators.columns import melt, union_with_label
from creditloom.operators.distributions import Distribution
from creditloom.sources import files
from creditloom.sources.schemas import APPLICANT_KEY, APPLICATION_MEASURES, TARGET
from creditloom.sources.tables import LoanTables
from creditloom.sources.workspace import resolve_output_folder, materialize_parquet

INCOME = "amt_income_total"
MAIN_COLUMNS = tuple(APPLICATION_MEASURES)

# A few extreme amounts would push most values into the first bin, so some charts only use values below these caps.
INCOME_CAP = 1_000_000
COMPARISON_CAP = 500_000

# Filter condition for each population in the income report, and the populations each chart type covers.
POPULATIONS = {
    "all": "true",
    "under_1m": f"value < {INCOME_CAP}",
    "target_0": f"{TARGET} = 0 AND value < {COMPARISON_CAP}",
    "target_1": f"{TARGET} = 1 AND value < {COMPARISON_CAP}",
}
CHARTS = {
    "histogram": ("all", "under_1m"),
    "bars": tuple(POPULATIONS),
    "curve": tuple(POPULATIONS),
    "violin": ("target_0", "target_1"),
    "box": ("all", "target_0", "target_1"),
}


def numeric_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute a histogram for each numeric application column, including income."""
    train_df = LoanTables(spark, data_dir)["application_train"]
    long_df = melt(train_df, get_feature_names(train_df))
    return (
        Distribution.moments(long_df, ["column_name"]).histogram(bins).drop("density")
    )


def income_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram (area 1) of incomes below one million, choosing the bin count from their spread."""
    incomes = _melt_applications(spark, data_dir, [INCOME], f"{INCOME} < {INCOME_CAP}")
    return (
        Distribution.exact(incomes, ["column_name"])
        .density_histogram()
        .drop("column_name")
    )


def income_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate (KDE) of all incomes, evaluated at 200 points."""
    incomes = _melt_applications(spark, data_dir, [INCOME])
    return (
        Distribution.moments(incomes, ["column_name"])
        .with_ties_counted()
        .kernel_density()
        .drop("column_name", "n")
    )


def numeric_box_summaries(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = MAIN_COLUMNS
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the application columns that features are derived from."""
    return Distribution.exact(
        _melt_applications(spark, data_dir, columns), ["column_name"]
    ).box()


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicants whose income is more than 1.5 IQR outside the quartiles, with the fence it crosses."""
    incomes = _melt_applications(spark, data_dir, [INCOME])
    outliers = Distribution.exact(incomes, ["column_name"]).outliers(incomes)
    return outliers.drop("column_name").withColumnRenamed("value", INCOME)


def income_violin_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute violin plot data (density curve and box statistics) per target class for incomes below 500,000."""
    return violins_by_target(
        spark, data_dir, columns=[INCOME], amounts_below=COMPARISON_CAP
    ).drop("column_name")


def violins_by_target(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = MAIN_COLUMNS,
    amounts_below: float | None = None,
) -> DataFrame:
    """Compute violin plot data (density curve and box statistics) per target class for the main application columns.

    All finite values are included, unless ``amounts_below`` sets an upper bound for the ``amt_`` columns.
    """
    return _distribution_by_target(spark, data_dir, columns, amounts_below).violin()


def distribution_by_target(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = MAIN_COLUMNS,
    amounts_below: float | None = COMPARISON_CAP,
) -> DataFrame:
    """Compute a density histogram and KDE per target class for the main application columns.

    The ``amt_`` columns are filtered to values under ``amounts_below``. Pass None to include all values.
    """
    distribution = _distribution_by_target(spark, data_dir, columns, amounts_below)
    charts = {
        "bars": distribution.density_histogram().withColumnsRenamed(
            {"bin_no": "point_no", "bin_low": "x"}
        ),
        "curve": distribution.kernel_density(),
    }
    return union_with_label(charts, "chart").select(
        "column_name", TARGET, "chart", "point_no", "x", "density"
    )


def income_distribution_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``report``: every income chart as (x, y) points, overall, without extreme values and by target class.

    A box plot is encoded as five points from whisker to whisker, with the outlier counts as the y of the outer two.
    """
    population_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in POPULATIONS.items()
    )
    incomes = _melt_applications(spark, data_dir, [INCOME]).selectExpr(
        "value", f"explode(array({population_exprs})) AS population"
    )
    distribution = Distribution.exact(
        incomes.where("population IS NOT NULL"), ["population"]
    )
    by_chart = {
        chart: distribution.where(f"population IN ({literal_list(names)})")
        for chart, names in CHARTS.items()
    }

    box_points = "0, whisker_low, n_low, 1, q1, NULL, 2, median, NULL, 3, q3, NULL, 4, whisker_high, n_high"
    points = {
        "histogram": by_chart["histogram"]
        .histogram()
        .select("population", "bin_no", "bin_low", "n_rows"),
        "bars": by_chart["bars"]
        .density_histogram()
        .select("population", "bin_no", "bin_low", "density"),
        "curve": by_chart["curve"]
        .kernel_density()
        .select("population", "point_no", "x", "density"),
        "violin": by_chart["violin"]
        .violin_curve()
        .select("population", "point_no", "x", "density"),
        "box": by_chart["box"]
        .box()
        .selectExpr("population", f"stack(5, {box_points})"),
    }
    charts = {
        chart: df.toDF("population", "point_no", "x", "y")
        for chart, df in points.items()
    }
    report = union_with_label(charts, "chart").select(
        "population", "chart", "point_no", "x", "y"
    )
    return materialize_parquet(
        report,
        files.join_path(
            resolve_output_folder(spark, output_dir, "income_distribution_report"),
            "report",
        ),
    )


def _melt_applications(
    spark: SparkSession, data_dir: str, columns: Sequence[str], condition: str = "true"
) -> DataFrame:
    return melt(
        LoanTables(spark, data_dir)["application_train"].where(condition),
        columns,
        [APPLICANT_KEY, TARGET],
    )


def _distribution_by_target(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    amounts_below: float | None,
) -> Distribution:
    long_df = _melt_applications(spark, data_dir, columns)
    if amounts_below is not None:
        long_df = long_df.where(
            f"value < {literal(amounts_below)} OR NOT startswith(column_name, 'amt_')"
        )
    return Distribution.exact(long_df, ["column_name", TARGET])
