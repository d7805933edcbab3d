"""Features of the current application: external scores and affordability ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import ratio, row_mean, row_std
from creditloom.functions.sql import literal
from creditloom.operators.cleaning import impute_mean, nans_to_nulls
from creditloom.operators.columns import with_expressions

EXT_SOURCE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")
EXT_SOURCE_STD_COLUMN = "apps_ext_source_std"

# Maps each feature name to its SQL expression.
FEATURE_EXPRESSIONS = {
    "apps_ext_source_mean": row_mean(EXT_SOURCE_COLUMNS),
    EXT_SOURCE_STD_COLUMN: row_std(EXT_SOURCE_COLUMNS),
    "apps_annuity_credit_ratio": ratio("amt_annuity", "amt_credit"),
    "apps_goods_credit_ratio": ratio("amt_goods_price", "amt_credit"),
    "apps_annuity_income_ratio": ratio("amt_annuity", "amt_income_total"),
    "apps_credit_income_ratio": ratio("amt_credit", "amt_income_total"),
    "apps_goods_income_ratio": ratio("amt_goods_price", "amt_income_total"),
    "apps_cnt_fam_income_ratio": ratio("amt_income_total", "cnt_fam_members"),
    "apps_employed_birth_ratio": ratio("days_employed", "days_birth"),
    "apps_income_employed_ratio": ratio("amt_income_total", "days_employed"),
    "apps_income_birth_ratio": ratio("amt_income_total", "days_birth"),
    "apps_car_birth_ratio": ratio("own_car_age", "days_birth"),
    "apps_car_employed_ratio": ratio("own_car_age", "days_employed"),
}


def add_features(applications: DataFrame) -> DataFrame:
    """Add the 13 application features, mean-imputing the score std for rows with fewer than two external scores."""
    return impute_mean(
        with_expressions(nans_to_nulls(applications), FEATURE_EXPRESSIONS),
        EXT_SOURCE_STD_COLUMN,
    )


def compute_mean_ext_source_std(applications: DataFrame) -> float | None:
    """Return the mean of the non-NULL per-row standard deviations of the external scores, to save with a model."""
    return applications.selectExpr(
        f"avg({FEATURE_EXPRESSIONS[EXT_SOURCE_STD_COLUMN]})"
    ).first()[0]


def add_features_with_fill(
    applications: DataFrame, std_fill_value: float | None
) -> DataFrame:
    """Add the application features, imputing the score std with a precomputed value so that rows are independent."""
    std_expr = f"coalesce({FEATURE_EXPRESSIONS[EXT_SOURCE_STD_COLUMN]}, {literal(std_fill_value)})"
    return with_expressions(
        nans_to_nulls(applications),
        FEATURE_EXPRESSIONS | {EXT_SOURCE_STD_COLUMN: std_expr},
    )
