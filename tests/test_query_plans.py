"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest

from creditloom.catalog import discover_jobs
from creditloom.features import matrix
from creditloom.operators.columns import melt
from creditloom.sources.tables import LoanTables
from tests.support import assert_same_table, get_executed_plan, session_settings

pytestmark = pytest.mark.usefixtures("as_if_large")

UNWANTED_NODES = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|collect_list|collect_set"
)


def count_scans(plan: str) -> int:
    return plan.count("FileScan")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (?:hash|range)partitioning", plan))


@pytest.mark.parametrize(
    "name",
    [
        "previous_profile",
        "previous_amounts_by_status",
        "bureau_all_loans",
        "pos_profile",
        "card_profile",
    ],
)
def test_profile_uses_one_scan_and_one_shuffle(spark, tiny_data, name):
    plan = get_executed_plan(discover_jobs()[name](spark, tiny_data))
    assert (count_scans(plan), count_shuffles(plan)) == (1, 1)


def test_joining_history_features_shuffles_only_applications(spark, tiny_data):
    tables = LoanTables(spark, tiny_data)
    history_shuffles = sum(
        count_shuffles(get_executed_plan(df))
        for df in matrix.build_history_features(tables, "all_history").values()
    )
    plan = get_executed_plan(
        matrix.build_feature_table(tables["applications"], tables, "all_history")
    )
    assert count_shuffles(plan) == history_shuffles + 1
    assert not UNWANTED_NODES.search(plan)
    assert "Broadcast" not in plan and "Expand" not in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("bureau_active_loans", "EqualTo(credit_active,Active)"),
        ("previous_status_counts", "In(name_contract_status, [Approved,Refused])"),
        ("instalment_recency_windows", "GreaterThanOrEqual(days_entry_payment,-730.0)"),
        ("approx_payment_density", "LessThan(amt_payment,500000.0)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, tiny_data, name, pushed):
    assert pushed in get_executed_plan(discover_jobs()[name](spark, tiny_data))


def test_small_batch_prefilters_history_only_when_broadcastable(spark, tiny_data):
    tables = LoanTables(spark, tiny_data)
    batch_df = tables["application_test"]
    (unfiltered_df,) = matrix.build_history_features(
        tables, "previous", batch_df
    ).values()
    assert "Broadcast" not in get_executed_plan(unfiltered_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        (filtered_df,) = matrix.build_history_features(
            tables, "previous", batch_df
        ).values()
    assert_same_table(
        filtered_df.toArrow(),
        unfiltered_df.join(batch_df, "sk_id_curr", "left_semi").toArrow(),
    )


def test_small_batch_prefilters_bureau_balances_before_aggregation(spark, tiny_data):
    tables = LoanTables(spark, tiny_data)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        profile_df = matrix.build_history_features(
            tables, "bureau", tables["application_test"]
        )["bureau_profile"]
    assert re.search(
        r"BroadcastHashJoin \[sk_id_bureau#\w+\].*LeftSemi",
        get_executed_plan(profile_df),
    )


def test_payment_box_plot_reuses_materialized_join(spark, tiny_data):
    plan = get_executed_plan(
        discover_jobs()["approx_payment_box_by_target"](spark, tiny_data)
    )
    assert (count_scans(plan), count_shuffles(plan), "sk_id_curr" in plan) == (
        1,
        1,
        False,
    )


def test_income_kde_aggregates_duplicate_values_before_exploding_grid(spark, tiny_data):
    plan = get_executed_plan(discover_jobs()["income_kernel_density"](spark, tiny_data))
    assert count_scans(plan) == 1
    assert re.search(
        r"Exchange hashpartitioning\(column_name#\d+, value#",
        plan.rpartition("Generate explode")[2],
    )


def test_melt_adds_no_filter_on_exploded_array(spark):
    assert "Filter" not in get_executed_plan(
        melt(spark.range(5).selectExpr("id", "id * 2 AS twice"), ["id", "twice"])
    )


def test_scans_prune_unused_columns(spark, tiny_data):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(
            discover_jobs()["delinquency_across_sources"](spark, tiny_data)
        ),
    )
    assert len(schemas) == 8
    assert max(schema.count(":") for schema in schemas) == 3


@pytest.mark.parametrize("name", ["holdout_split", "kfold_assign"])
def test_split_assignment_does_not_shuffle(spark, tiny_data, name):
    assert "Exchange" not in get_executed_plan(discover_jobs()[name](spark, tiny_data))


@pytest.mark.parametrize(
    "name",
    [
        "validate_previous_csv",
        "auc_by_segment",
        "distribution_by_target",
        "heavy_applicants",
        "history_coverage",
    ],
)
def test_plan_has_no_cross_joins_python_udfs_or_collect_aggregates(
    spark, tiny_data, name
):
    assert not UNWANTED_NODES.search(
        get_executed_plan(discover_jobs()[name](spark, tiny_data))
    )
