"""Tests for the load report, which is computed while the tables are written. All CSV data is synthetic."""

from __future__ import annotations

import pytest

from creditloom.operators.column_stats import summarize_columns
from creditloom.operators.columns import union_with_label
from creditloom.plans.maintenance.loading import LOADED_TABLES, load_csv_sources
from creditloom.sources.schemas import SOURCE_TABLES
from creditloom.sources.tables import LoanTables
from creditloom.sources.workspace import materialize_parquet
from tests.support import INF, NAN, assert_same_table

SOURCES = dict.fromkeys(SOURCE_TABLES, "sk_id_curr\n") | {
    "application_train": "sk_id_curr,target,occupation\n1,0, né \n1,0, né \n,1,NA\n",
    "application_test": "occupation,sk_id_curr\n,2\n",
    "bureau_balance": "sk_id_bureau,months_balance,status\n7,-1,0\n7,-1,0\n,,\n",
}


def load(spark, data_dir, sources):
    for name, text in sources.items():
        (data_dir / f"{name}.csv").write_text(text, encoding="utf-8")
    return load_csv_sources(spark, str(data_dir), str(data_dir / "loaded"))


def test_report_summarizes_written_tables_without_rescanning(spark, tmp_path):
    report_df = load(spark, tmp_path, SOURCES)
    assert report_df.inputFiles() == []
    tables = LoanTables(spark, str(tmp_path / "loaded"))
    expected_df = union_with_label(
        {name: summarize_columns(tables[name]) for name in LOADED_TABLES}, "table_name"
    )
    assert_same_table(report_df.toArrow(), expected_df.toArrow())


def test_load_fails_on_type_mismatch(spark, tmp_path):
    with pytest.raises(Exception, match="is declared"):
        load(spark, tmp_path, SOURCES | {"bureau": "sk_id_curr\ntwelve\n"})


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (None, NAN, None, None),
            *[(2**63 - 1, 0.1, -INF, "𝄞 ")] * 2,
            (-1, None, INF, ""),
        ],
    ],
)
def test_summary_during_write_matches_summary_after_write(spark, table, tmp_path, rows):
    path = str(tmp_path / "stored")
    source_df = table(
        "id bigint, `it's.odd` float, columns double, note string", rows
    ).repartition(3)
    actual_df = summarize_columns(
        source_df, during=lambda df: materialize_parquet(df, path)
    )
    expected_df = summarize_columns(spark.read.parquet(path))
    assert (actual_df.dtypes, actual_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )
