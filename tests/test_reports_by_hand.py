"""Tests for reports on small synthetic tables, against values computed by hand or with NumPy and pandas."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import numpy as np
import pytest

from creditloom.catalog import discover_jobs
from creditloom.operators.correlations import pairwise_correlations
from tests.awkward_data import write_tables
from tests.support import INF, NAN, collect_by_key, query_duckdb, collect_tuples


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


LATE_EVENING = datetime(2024, 1, 1, 23, 59, 59, tzinfo=timezone.utc)
NEXT_DAY = datetime(2024, 1, 2, tzinfo=timezone.utc)
MONTHLY_BALANCE_COLUMNS = "sk_id_prev sk_id_curr months_balance sk_dpd"
TABLES = {
    "application_train": rows(
        "sk_id_curr target ext_source_1 owns_car",
        *((1, 1, 0.25, "Y"), (2, 0, 0.25, "N"), (3, 0, 0.5, "N"), (4, 1, NAN, None)),
    ),
    "application_test": rows("sk_id_curr", (5,)),
    "previous_application": rows("sk_id_prev sk_id_curr", (10, 1)),
    "pos_cash_balance": rows(
        MONTHLY_BALANCE_COLUMNS,
        (10, 1, -20, 120),
        (10, 1, -20, 120),
        (10, 1, -19, 1),
        (10, 1, -19, 0),
        (11, 2, -1, 0),
        (12, 99, -1, 0),
    ),
    "credit_card_balance": rows(
        MONTHLY_BALANCE_COLUMNS, (13, 3, -4, 119), (13, 3, -3, 5)
    ),
    "bureau_updates": rows(
        "update_id sent_at credit_active credit_day_overdue",
        *[(1, LATE_EVENING, "Active", 120)] * 2,
        *((2, LATE_EVENING, "Active ", 0), (3, NEXT_DAY, "Closed", 121)),
    ),
    "previous_csv_files": rows(
        "file_id csv_text", (1, "A,b,c\n1,1.5,x\nNA,2,3"), (2, "a,d\n+2,\nshort")
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)
    return lambda name, condition="true": discover_jobs()[name](spark, data_dir).where(
        condition
    )


def test_key_integrity_audit_reports_orphans_and_skew(run):
    audit_df = run("key_integrity_audit", "child_table = 'pos_cash_balance'").drop(
        "child_table"
    )
    assert collect_tuples(audit_df, "key_column") == [
        ("sk_id_curr", 6, 3, 1, 1, 4),
        ("sk_id_prev", 6, 3, 2, 2, 4),
    ]


def test_counts_duplicate_and_conflicting_rows(run):
    assert collect_tuples(
        run("repeated_rows_audit", "table_name = 'pos_cash_balance'")
    ) == [("pos_cash_balance", 6, 5, 4, 1)]


def test_history_coverage(run):
    coverage_df = run("history_coverage", "source_table = 'pos_cash_balance'").drop(
        "source_table"
    )
    assert collect_tuples(coverage_df, "split") == [
        ("test", 1, 0, 0, 0, 0),
        ("train", 4, 2, 0.5, 5, 4),
    ]


def test_arrears_levels(run):
    delinquency_df = run("delinquency_across_sources").orderBy("sk_id_curr")
    levels = collect_tuples(
        delinquency_df.select(
            "pos_level", "card_level", "worst_level", "n_late_sources"
        )
    )
    assert levels == [
        (2, None, 2, 1),
        (0, None, 0, 0),
        (None, 1, 1, 1),
        *[(None, None, None, 0)] * 2,
    ]


def test_default_rates(run):
    by_category_df = run("default_rate_by_category", "column_name = 'owns_car'").drop(
        "column_name"
    )
    assert collect_tuples(by_category_df, "rank_no") == [
        (1, "N", 2, 0, 0),
        (2, "Y", 1, 1, 1),
        (3, None, 1, 1, 1),
    ]
    by_level_df = run(
        "default_rate_by_delinquency", "source_table = 'pos_cash_balance'"
    ).drop("source_table")
    assert collect_tuples(by_level_df, "arrears_level") == [
        (-1, 2, 1, 0.5),
        (0, 1, 0, 0),
        (2, 1, 1, 1),
    ]


def test_tied_values_are_assigned_to_the_same_band(run):
    assert collect_tuples(
        run("class_shares_by_band", "column_name = 'ext_source_1'").drop("column_name"),
        "band",
    ) == [
        (0, None, None, 0, 1, 0, 0.5, 1),
        (1, 0.25, 0.25, 1, 1, 0.5, 0.5, 0.5),
        (7, 0.5, 0.5, 1, 0, 0.5, 0, 0),
    ]


def test_auc_and_log_loss(run):
    (actual,) = collect_tuples(
        run("external_score_auc", "score_name = 'ext_source_1'").drop("score_name")
    )
    assert actual == pytest.approx((1, 2, 0.75, -math.log(0.75 * 0.25 * 0.5) / 3))


def test_infers_csv_types_and_reports_counts_per_type(run):
    assert collect_tuples(run("infer_csv_types"), "column_name") == [
        ("a", 2, 1, 2, 0, 0, "bigint"),
        ("b", 1, 0, 1, 1, 0, "double"),
        ("c", 1, 0, 1, 0, 1, "string"),
        ("d", 1, 1, 0, 0, 0, "double"),
    ]


def test_arrears_watchlist(run):
    assert collect_tuples(run("stream_balance_arrears"), "sk_id_curr") == [
        (1, 4, 3, 2, 120, -19, 1),
        (3, 2, 2, 0, 119, -3, 1),
    ]


def test_bureau_feed_daily_aggregates(run):
    expected = [(date(2024, 1, 1), 2, 1, 1, 0, 0.5), (date(2024, 1, 2), 1, 0, 1, 1, 1)]
    assert collect_tuples(run("stream_bureau_feed_daily"), "sent_date") == expected


@pytest.mark.parametrize("cap", [None, 500_000])
def test_violin_plots_use_all_amounts_unless_capped(spark, small_data, cap):
    options = {"amounts_below": cap} if cap else {}
    violins_df = discover_jobs()["violins_by_target"](
        spark, small_data, columns=["amt_credit"], **options
    )
    loans_pdf = query_duckdb(
        small_data,
        "SELECT target, amt_credit FROM application_train WHERE isfinite(amt_credit)",
    ).to_pandas()
    assert loans_pdf.amt_credit.max() > 500_000
    for target, row in collect_by_key(
        violins_df.where("point_no = 0"), "target"
    ).items():
        amounts = loans_pdf.amt_credit[
            (loans_pdf.target == target) & (loans_pdf.amt_credit < (cap or INF))
        ]
        expected = [len(amounts), *np.quantile(amounts, [0.25, 0.5, 0.75])]
        assert [row[name] for name in ("n", "q1", "median", "q3")] == pytest.approx(
            expected
        )


def test_correlations_use_only_rows_where_both_values_are_finite(table):
    data = [
        (1.0, 6.0, 0.1),
        (2.0, 4.0, 0.1),
        (3.0, 2.0, 0.1),
        (INF, None, 5.0),
        (1e30, NAN, None),
    ]
    df = table("a double, b double, c double", data)
    actual = collect_tuples(
        pairwise_correlations(df, ["c", "b", "a"]), "column_a", "column_b"
    )
    assert actual == [
        ("a", "b", 3, pytest.approx(-1)),
        ("a", "c", 3, None),
        ("b", "c", 3, None),
    ]
    assert collect_tuples(pairwise_correlations(df.limit(0), ["a", "b"])) == [
        ("a", "b", 0, None)
    ]
