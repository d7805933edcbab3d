"""Default rates for groups of labelled applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from creditloom.features import arrears
from creditloom.features.matrix import get_feature_names
from creditloom.operators.columns import melt, to_aliased_columns, text_columns
from creditloom.operators.metrics import class_bands
from creditloom.operators.ordering import add_row_numbers
from creditloom.sources.schemas import APPLICANT_KEY, TARGET
from creditloom.sources.tables import LoanTables

_DEFAULT_RATE_AGGREGATES = {
    "n_bad": f"count_if({TARGET} = 1)",
    "default_rate": f"count_if({TARGET} = 1) / count(*)",
}


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and frequency rank of each value in each string column, including NULL."""
    labelled_df = LoanTables(spark, data_dir)["application_train"]
    categories_df = (
        melt(
            labelled_df,
            text_columns(labelled_df),
            [APPLICANT_KEY, TARGET],
            value="category",
            data_type="string",
        )
        .groupBy("column_name", "category")
        .agg(
            *to_aliased_columns(
                _DEFAULT_RATE_AGGREGATES,
                n_rows="count(*)",
                first_id=f"min({APPLICANT_KEY})",
            )
        )
    )
    ranked_df = add_row_numbers(
        categories_df, ["column_name"], [desc("n_rows"), "first_id"]
    )
    return ranked_df.selectExpr(
        "column_name",
        "int(row_no) AS rank_no",
        "category",
        "n_rows",
        *_DEFAULT_RATE_AGGREGATES,
    )


def default_rate_by_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by worst arrears level in each history table.

    Levels: -1 unknown, 0 never late, 1 late, 2 severely late.
    """
    tables = LoanTables(spark, data_dir)
    levels_df = arrears.add_arrears_levels(
        tables["application_train"].select(APPLICANT_KEY, TARGET), tables
    )
    by_source_df = levels_df.select(TARGET, *to_aliased_columns(arrears.LEVEL_COLUMNS))
    return (
        melt(by_source_df, list(arrears.LEVEL_COLUMNS), [TARGET], data_type="int")
        .groupBy(
            *to_aliased_columns(
                source_table="column_name", arrears_level="coalesce(value, -1)"
            )
        )
        .agg(
            *to_aliased_columns({"n_applicants": "count(*)"} | _DEFAULT_RATE_AGGREGATES)
        )
    )


def class_shares_by_band(
    spark: SparkSession, data_dir: str, *, n_bands: int = 10
) -> DataFrame:
    """Bin good and bad loans over the full range of each numeric column, using the same bands for both classes."""
    labelled_df = LoanTables(spark, data_dir)["application_train"]
    return class_bands(
        melt(labelled_df, get_feature_names(labelled_df), [TARGET]),
        ["column_name"],
        TARGET,
        n_bands,
    )
