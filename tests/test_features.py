"""Tests for credit features, using small inputs and hand-computed expected values."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
import pytest

from creditloom.features import (
    applications,
    bureau,
    cards,
    instalments,
    matrix,
    pos,
    previous,
)
from creditloom.features.preparation import FeaturePreprocessor
from creditloom.sources.tables import LoanTables
from tests.awkward_data import get_arrow_schema, write_tables
from tests.support import INF, NAN, collect_by_key, collect_tuples


@pytest.fixture
def source(spark):
    """Return a factory that builds a source table from a subset of its columns, leaving the rest NULL."""

    def build(name, columns, rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, get_arrow_schema(name))
        )

    return build


def collect_columns(features_df, *columns):
    return collect_tuples(features_df.orderBy("sk_id_curr").select(*columns))


def test_missing_ext_source_std_is_imputed_with_mean(source):
    rows = [
        (1, 0.2, 0.4, 0.6),
        (2, 0.1, NAN, 0.5),
        (3, 0.7, None, None),
        (4, None, None, None),
    ]
    df = source(
        "applications", "sk_id_curr ext_source_1 ext_source_2 ext_source_3", rows
    )
    stddevs = [
        stddev
        for (stddev,) in collect_columns(
            applications.add_features(df), "apps_ext_source_std"
        )
    ]
    assert stddevs == pytest.approx([0.2, 0.282843, 0.241421, 0.241421], abs=1e-6)
    assert applications.compute_mean_ext_source_std(df) == pytest.approx(stddevs[2])
    assert collect_columns(
        applications.add_features_with_fill(df, 9.0), "apps_ext_source_std"
    )[2:] == [(9,), (9,)]


def test_income_ratios_use_family_size_and_keep_days_employed_sentinel(source):
    columns = "sk_id_curr amt_income_total cnt_fam_members days_employed"
    df = source("applications", columns, [(1, 365243, 2, 365243), (2, 100, 4, 0)])
    actual = collect_columns(
        applications.add_features(df),
        "apps_cnt_fam_income_ratio",
        "apps_income_employed_ratio",
    )
    assert actual == [(182621.5, 1), (25, INF)]


def test_sentinel_date_produces_null_date_diff(source):
    columns = "sk_id_curr days_last_due_1st_version days_last_due amt_credit"
    df = source(
        "previous_application", columns, [(1, -100, -130, 1), (2, -100, 365243, 365243)]
    )
    actual = collect_columns(
        previous.add_row_features(df), "prev_days_last_due_diff", "amt_credit"
    )
    assert actual == [(30, 1), (None, 365243)]


def test_status_ratios_divide_by_all_applications_and_are_null_without_decision(source):
    rows = [
        (1, "Approved"),
        (1, "Approved"),
        (1, "Refused"),
        (1, None),
        (2, "Approved"),
        (3, "approved"),
    ]
    profile_df = previous.profile(
        source("previous_application", "sk_id_curr name_contract_status", rows)
    )
    assert collect_columns(profile_df, "prev_approved_ratio", "prev_refused_ratio") == [
        (0.5, 0.25),
        (1, 0),
        (None, None),
    ]
    assert (
        collect_columns(
            profile_df, "prev_amt_down_payment_sum", "prev_amt_down_payment_mean"
        )
        == [(0, None)] * 3
    )


def test_bureau_dpd_ratios_and_monthly_balance_aggregates(source):
    rows = [
        (10, 1, "Active", 120),
        (11, 1, "Closed", 0),
        (12, 1, "Closed", 0),
        (13, 1, None, 0),
        (20, 2, "Active ", 9),
    ]
    loans = source(
        "bureau", "sk_id_bureau sk_id_curr credit_active credit_day_overdue", rows
    )
    balances = source(
        "bureau_balance",
        "sk_id_bureau status",
        [(10, "5"), (11, "0"), (11, "C"), (11, "1"), (99, "5")],
    )
    first, second = (
        row
        for _, row in sorted(
            collect_by_key(bureau.build_profile(loans, balances), "sk_id_curr").items()
        )
    )

    assert (
        first["bureau_act_is_dpd_ratio"],
        first["bureau_act_is_dpd_over120_ratio"],
    ) == (0.25, 0)
    assert first["bureau_bal_sk_id_curr_count"] == 4
    assert first["bureau_bal_bureau_bal_is_dpd_mean"] == 0.5
    assert first["bureau_bal_bureau_bal_is_dpd_over120_mean"] == 0.25
    assert {
        value
        for name, value in second.items()
        if name.startswith(("bureau_act_", "bureau_bal_"))
    } == {None}


def test_lookback_window_boundary_for_each_history_table(source):
    pos_balances = source(
        "pos_cash_balance", "sk_id_curr months_balance", [(1, -19), (2, -20)]
    )
    payments = source(
        "installments_payments",
        "sk_id_curr days_entry_payment",
        [(1, -365), (2, -366), (2, NAN)],
    )
    card_balances = source(
        "credit_card_balance", "sk_id_curr months_balance", [(1, -3), (2, -4)]
    )
    assert collect_columns(pos.profile(pos_balances), "pos_m20sk_id_curr_count") == [
        (1,),
        (None,),
    ]
    assert collect_columns(
        instalments.profile(payments), "ins_d365sk_id_curr_count"
    ) == [(1,), (None,)]
    assert collect_columns(cards.profile(card_balances), "card_m3sk_id_curr_count") == [
        (1,),
        (None,),
    ]


def test_counts_distinct_instalment_numbers_across_int32_range(source):
    instalment_numbers = [0, 1, 63, 64, 65, 127, 128, -1, -64, -65, 2**31 - 1, -(2**31)]
    payments = source(
        "installments_payments",
        "sk_id_prev num_instalment_number",
        [(1, n) for n in instalment_numbers * 2],
    )
    loans = source(
        "previous_application",
        "sk_id_prev name_contract_status",
        [(1, "Approved"), (2, "Approved")],
    )
    summary_df = instalments.summarize_repayments(loans, payments).orderBy("sk_id_prev")
    assert collect_tuples(
        summary_df.select("n_payments", "n_instalments", "amt_paid")
    ) == [(24, 12, 0), (None, None, None)]


def test_applicant_without_history_is_retained_with_null_features(spark, tmp_path):
    rows_by_table = {
        "application_test": [{"sk_id_curr": 1}],
        "bureau": [{"sk_id_bureau": 5, "sk_id_curr": 2}],
    }
    tables = LoanTables(spark, write_tables(tmp_path, rows_by_table))
    (row,) = matrix.build_feature_table(
        tables["applications"], tables, "all_history"
    ).collect()
    assert tuple(row) == (1, *[None] * 447)


def test_feature_sets_have_expected_sizes_and_are_subsets_of_full_set(spark, tiny_data):
    tables = LoanTables(spark, tiny_data)
    df = tables["applications"]
    preprocessor = FeaturePreprocessor.learn(df, "all_history")
    features_by_set = {
        name: matrix.get_feature_names(
            replace(preprocessor, feature_set=name).apply(df, tables)
        )
        for name in matrix.FEATURE_SETS
    }
    assert [len(features) for features in features_by_set.values()] == [
        120,
        174,
        274,
        446,
    ]
    assert {
        name: matrix.filter_feature_names(
            features_by_set["all_history"], df.columns, name
        )
        for name in features_by_set
    } == features_by_set


def test_string_columns_are_encoded_when_later_batch_has_numeric_types(
    spark, table, tmp_path
):
    score_schema = "ext_source_1 double, ext_source_2 double, ext_source_3 double"
    train_df = table(
        f"sk_id_curr int, target int, branch string, note string, {score_schema}",
        [(1, 0, "77", "x", 0, 0, 0)],
    )
    batch_df = table(
        f"sk_id_curr int, branch bigint, note double, {score_schema}",
        [(2, 77, None, 0, 0, 0)],
    )
    FeaturePreprocessor.learn(train_df, "applications").save(str(tmp_path))
    preprocessed_df = FeaturePreprocessor.load(spark, str(tmp_path)).apply(
        batch_df, LoanTables(spark, str(tmp_path))
    )
    assert collect_tuples(preprocessed_df.select("branch", "note")) == [(0, -1)]


def test_check_row_count_raises_on_mismatch(spark):
    with pytest.raises(ValueError, match="turned 3 applications into 4 rows"):
        matrix.check_row_count(spark.range(4), spark.range(3))
