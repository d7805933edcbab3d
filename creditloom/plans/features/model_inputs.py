"""Jobs that prepare model inputs: categorical encoding, null imputation and validation splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import run_concurrently
from creditloom.features import matrix
from creditloom.features.preparation import (
    NUMERIC_FILL_VALUE,
    FeaturePreprocessor,
    build_category_dictionary,
)
from creditloom.operators.cleaning import fill_constant
from creditloom.operators.column_stats import count_nulls
from creditloom.operators.columns import union_with_label, text_columns
from creditloom.operators.encoding import encode_text
from creditloom.operators.splits import (
    N_FOLDS,
    build_fold_expr,
    build_holdout_expr,
    split_labelled_unlabelled,
)
from creditloom.sources import files
from creditloom.sources.schemas import APPLICANT_KEY, TARGET
from creditloom.sources.tables import LoanTables
from creditloom.sources.workspace import (
    checkpoint,
    resolve_output_folder,
    materialize_parquet,
)


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``dictionary``: the code of each category in the applications, and where and how often it occurs."""
    folder = resolve_output_folder(spark, output_dir, "category_dictionary")
    return _store_dictionary(LoanTables(spark, data_dir)["applications"], folder)


def encode_new_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a ``dictionary`` built from the labelled applications, and use that copy to encode the new applications.

    Unseen categories are encoded as -1, like missing values, and are counted in ``n_unseen``.
    """
    tables = LoanTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "encode_new_applications")
    dictionary_df = _store_dictionary(tables["application_train"], folder)
    test_df = tables["application_test"]
    return encode_text(
        test_df.select(APPLICANT_KEY, *text_columns(test_df)),
        dictionary_df,
        APPLICANT_KEY,
        unseen_count="n_unseen",
    )


def prepare_application_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``train`` and ``test``: the raw application columns with strings encoded and nulls filled with -999.

    Also writes ``dictionary`` and ``null_report``, which holds the null counts per column before and after filling.
    """
    applications_df = LoanTables(spark, data_dir)["applications"]
    folder = resolve_output_folder(spark, output_dir, "prepare_application_inputs")
    encoded_df = checkpoint(
        encode_text(
            applications_df, _store_dictionary(applications_df, folder), APPLICANT_KEY
        )
    )
    filled_df = fill_constant(encoded_df, NUMERIC_FILL_VALUE)
    null_report_df = union_with_label(
        {"before": count_nulls(encoded_df), "after": count_nulls(filled_df)}, "stage"
    )
    output_df, _ = run_concurrently(
        spark,
        lambda: _store_by_label(filled_df, folder, missing=NUMERIC_FILL_VALUE),
        lambda: materialize_parquet(
            null_report_df, files.join_path(folder, "null_report")
        ),
    )
    return matrix.to_compact_view(
        output_df.fillna({TARGET: NUMERIC_FILL_VALUE}), applications_df
    )


def model_input_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``train`` and ``test``: all 446 features, encoded with a shared ``dictionary``. Nulls are not filled."""
    tables = LoanTables(spark, data_dir)
    applications_df = tables["applications"]
    folder = resolve_output_folder(spark, output_dir, "model_input_tables")
    preprocessor = FeaturePreprocessor.learn(applications_df, "all_history")
    preprocessor.save(folder)
    output_df = _store_by_label(
        checkpoint(preprocessor.apply(applications_df, tables)), folder
    )
    matrix.check_row_count(output_df, applications_df)
    return matrix.to_compact_view(output_df, applications_df)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 30% of the labelled applications, rounded up. Deterministic for a given set of IDs."""
    labelled_df = LoanTables(spark, data_dir)["application_train"]
    return labelled_df.selectExpr(
        APPLICANT_KEY,
        TARGET,
        f"{build_holdout_expr(labelled_df, APPLICANT_KEY)} AS split",
    )


def kfold_assign(
    spark: SparkSession, data_dir: str, *, n_folds: int = N_FOLDS
) -> DataFrame:
    """Randomly assign the labelled applications to equal-sized folds. Deterministic for a given set of IDs."""
    labelled_df = LoanTables(spark, data_dir)["application_train"]
    return labelled_df.selectExpr(
        APPLICANT_KEY,
        TARGET,
        f"{build_fold_expr(labelled_df, APPLICANT_KEY, n_folds)} AS fold",
    )


def _store_dictionary(rows: DataFrame, folder: str) -> DataFrame:
    return materialize_parquet(
        build_category_dictionary(rows), files.join_path(folder, "dictionary")
    )


def _store_by_label(
    table: DataFrame, folder: str, missing: float | None = None
) -> DataFrame:
    """Write labelled rows to ``train`` and unlabelled rows, without the target column, to ``test``.

    Returns the union of both with a trailing ``split`` column.
    """
    labelled_df, unlabelled_df = split_labelled_unlabelled(table, TARGET, missing)
    train_df, test_df = run_concurrently(
        table.sparkSession,
        lambda: materialize_parquet(labelled_df, files.join_path(folder, "train")),
        lambda: materialize_parquet(unlabelled_df, files.join_path(folder, "test")),
    )
    return train_df.selectExpr("*", "'train' AS split").unionByName(
        test_df.selectExpr("*", "'test' AS split"), allowMissingColumns=True
    )
