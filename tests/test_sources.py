"""Tests for reading and writing tables. All CSV data here, including the malformed lines, is synthetic."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from creditloom.functions.csv_text import MISSING_TOKENS
from creditloom.operators.cleaning import nans_to_nulls
from creditloom.plans.features.matrices import matrix_previous
from creditloom.plans.maintenance.loading import (
    LOADED_TABLES,
    load_csv_applications,
    load_csv_sources,
)
from creditloom.sources import workspace
from creditloom.sources.csv_files import read_csv, write_csv, write_score_file
from creditloom.sources.schemas import SOURCE_TABLES
from creditloom.sources.tables import LoanTables
from tests.support import (
    INF,
    NAN,
    assert_same_table,
    collect_by_key,
    get_executed_plan,
    session_settings,
    collect_tuples,
)

INVALID_TYPE_LINES = [
    "twelve,1",
    "1.5,1",
    "3000000000,1",
    "1,12d",
    '1,"1,5"',
    "1,1e50",
    "1,-4e38",
    "1,0x1p3",
    "1," + "9" * 39,
]
INVALID_TYPE_LINES += ["1,1e50f", "1,0x1p999", "1,+NaN"]


@pytest.fixture
def csv_file(tmp_path):
    def write(text, name="source.csv"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write


def test_declared_types_match_by_name_and_other_types_are_inferred(spark, csv_file):
    path = csv_file("B,a,count,share,code,blank\n1,2,3,1,0,NA\nnull,,N/A,-inf,X,\n")
    df = read_csv(spark, path, {"A": "smallint", "b": "float", "absent": "int"})
    assert [data_type for _, data_type in df.dtypes] == [
        "float",
        "smallint",
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert df.columns == ["b", "a", "count", "share", "code", "blank"]
    assert collect_tuples(df, "code") == [
        (1, 2, 3, 1, "0", None),
        (None, None, None, -INF, "X", None),
    ]


def test_string_columns_keep_leading_zeros_and_missing_tokens_are_configurable(
    spark, csv_file
):
    df = read_csv(
        spark,
        csv_file("status,n\n01,-999\nNA,5\n"),
        {"status": "string"},
        missing_tokens=["-999"],
    )
    assert collect_tuples(df, "status") == [("01", None), ("NA", 5)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("line", INVALID_TYPE_LINES)
def test_read_fails_on_value_invalid_for_declared_type(spark, csv_file, line, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="is declared"
    ):
        read_csv(
            spark, csv_file(f"n,x\n1,1\n{line}\n"), {"n": "int", "x": "float"}
        ).collect()


@pytest.mark.parametrize("line", ["1", "1,2,3"])
def test_read_fails_on_wrong_field_count(spark, csv_file, line):
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(
            spark, csv_file(f"n,x\n{line}\n"), {"n": "int", "x": "float"}
        ).collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_newlines_are_preserved_with_lf_and_crlf(spark, csv_file, ending):
    lines = ["﻿id,t", '1,"a\nb"', '2,"c\r\nd"', '3," \\""e"" "', "4, f ", ""]
    df = read_csv(spark, csv_file(ending.join(lines)))
    assert collect_tuples(df, "id") == [
        (1, "a\nb"),
        (2, "c\r\nd"),
        (3, ' \\"e" '),
        (4, " f "),
    ]


def test_csv_with_single_line_records_is_split_across_partitions(spark, csv_file):
    path = csv_file("id,t\n" + "".join(f'{n},"a, ""b"""\n' for n in range(2000)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_csv(spark, path)
        assert df.rdd.getNumPartitions() > 4
        assert collect_tuples(df.groupBy("t").count()) == [('a, "b"', 2000)]


def test_csv_with_multiline_records_is_split_across_partitions(spark, csv_file):
    rng, buffer = random.Random(0), io.StringIO()
    rows = [
        (n, "." + "".join(rng.choices('a,"\n\r\\ é', k=rng.randrange(9))))
        for n in range(3000)
    ]
    rows.append((3000, "a record that spans several splits\n" * 500))
    for row in [("id", "t"), *rows]:
        csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=csv.QUOTE_NONNUMERIC,
        ).writerow(row)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_csv(spark, csv_file(buffer.getvalue()))
        assert df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert collect_tuples(df, "id") == rows


@pytest.mark.parametrize("first_value", ["0", "a\nb"])
def test_reads_mixed_line_endings_within_and_across_files(
    spark, csv_file, tmp_path, first_value
):
    csv_file(f'id,status\n1,"{first_value}"\n2,5\r\n\r\n3,NA\r\n', "one.csv")
    csv_file("ID,STATUS\r\n4,5\r\n5,C\n6,X", "two.csv")
    assert [
        row.status for row in read_csv(spark, str(tmp_path)).orderBy("id").collect()
    ] == [
        *(first_value, "5", None),
        *("5", "C", "X"),
    ]


@pytest.mark.parametrize(
    "broken", [{10: '"5'}, {10: '"5', 500: '"5'}, {10: '5"'}, {10: '"5"5"5"'}]
)
def test_malformed_quoting_error_reports_file_and_line(spark, csv_file, broken):
    path = csv_file(
        "id,status\n" + "".join(f"{n},{broken.get(n, 0)}\n" for n in range(1000)),
        "months.csv",
    )
    with pytest.raises(Exception, match=r"months\.csv.* line 12\b"):
        read_csv(spark, path, {"id": "int", "status": "int"}).count()


def test_schema_inference_uses_string_when_numeric_cast_would_alter_value(
    spark, csv_file, tmp_path
):
    csv_file(
        "ID,TARGET,HEX,HUGE,SPACED,LATE,WIDE\n1,0,0x1p3,1e999, 1,,9223372036854775808\n",
        "application_train.csv",
    )
    csv_file("WIDE,LATE,SPACED,HUGE,HEX,ID\n-inf,+7,2,1,1,2\n", "application_test.csv")
    report_df = load_csv_applications(spark, str(tmp_path), str(tmp_path / "out"))
    assert [row.data_type for row in report_df.collect()] == ["bigint"] * 2 + [
        "string"
    ] * 3 + ["bigint", "double"]
    assert collect_tuples(
        LoanTables(spark, str(tmp_path / "out"))["applications"], "id"
    ) == [
        (1, 0, "0x1p3", "1e999", " 1", None, 2.0**63),
        (2, None, "1", "1", "2", 7, -INF),
    ]


@pytest.mark.parametrize("value", ["2", '"2\n"'])
def test_read_fails_when_column_order_differs_across_files(
    spark, csv_file, tmp_path, value
):
    csv_file(f"a,b\n1,{value}\n", "one.csv")
    csv_file("b,a\n2,1\n", "two.csv")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_writes_scores_to_single_file_with_header(spark, tmp_path):
    scores_df = spark.range(4, numPartitions=4).selectExpr(
        "id AS sk_id_curr", "id / 4 AS score", "0 AS other"
    )
    write_score_file(scores_df, str(tmp_path / "out"), single_file=True)
    (part_file,) = (tmp_path / "out").glob("*.csv")
    header, *rows = csv.reader(part_file.read_text().splitlines())
    assert header == ["SK_ID_CURR", "TARGET"]
    assert sorted(rows) == [["0", "0.0"], ["1", "0.25"], ["2", "0.5"], ["3", "0.75"]]


def test_source_tables_round_trip_through_csv(spark, awkward_data, tmp_path):
    original_tables = LoanTables(spark, awkward_data)
    for name in SOURCE_TABLES:
        reordered_df = original_tables[name].select(
            *(column.upper() for column in reversed(original_tables[name].columns))
        )
        write_csv(reordered_df, str(tmp_path / "csv" / f"{name.upper()}.csv"))

    report_df = load_csv_sources(spark, str(tmp_path / "csv"), str(tmp_path / "loaded"))
    loaded_tables = LoanTables(spark, str(tmp_path / "loaded"))
    for name in (*SOURCE_TABLES, "applications"):
        expected_df = nans_to_nulls(original_tables[name]).replace(
            list(MISSING_TOKENS), None
        )
        assert sorted(loaded_tables[name].columns) == sorted(expected_df.columns)
        assert_same_table(
            loaded_tables[name].select(expected_df.columns).toArrow(),
            expected_df.toArrow(),
        )
    assert report_df.count() == sum(
        len(original_tables[name].columns) for name in LOADED_TABLES
    )

    csv_df, parquet_df = (
        matrix_previous(spark, str(tmp_path / folder)) for folder in ("csv", "loaded")
    )
    assert_same_table(csv_df.toArrow(), parquet_df.toArrow())


def test_parquet_columns_are_cast_to_declared_schema(spark, table, tmp_path):
    source_df = table(
        "SK_ID_BUREAU int, MONTHS_BALANCE double, Extra string",
        [(1, -3.0, "x"), (2, NAN, None)],
    )
    source_df.write.parquet(str(tmp_path / "bureau_balance.parquet"))
    result_df = LoanTables(spark, str(tmp_path))["bureau_balance"]
    assert result_df.dtypes == [
        ("sk_id_bureau", "bigint"),
        ("months_balance", "int"),
        ("extra", "string"),
    ]
    assert collect_tuples(result_df, "sk_id_bureau") == [(1, -3, "x"), (2, None, None)]


def test_unknown_application_columns_pass_through_to_feature_table(
    spark, tiny_data, tmp_path
):
    tables = LoanTables(spark, tiny_data)
    for name in ("application_train", "application_test", "previous_application"):
        extra_exprs = (
            ["sk_id_curr * 2 AS `prev_shoe.size`", "'x' AS hobby"]
            if name.startswith("application")
            else []
        )
        tables[name].selectExpr("*", *extra_exprs).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    rows_by_key = collect_by_key(
        matrix_previous(spark, str(tmp_path), str(tmp_path / "out")), "sk_id_curr"
    )
    for key, row in rows_by_key.items():
        assert (row["other_numbers"]["prev_shoe.size"], row["hobby"]) == (2 * key, "x")
    assert (
        len(spark.read.parquet(str(tmp_path / "out" / "features")).columns)
        == 122 + 2 + 54
    )


def test_application_column_is_string_if_string_in_either_train_or_test(
    spark, csv_file, tmp_path
):
    csv_file("SK_ID_CURR,TARGET,DESK,HOBBY\n1,0,007,chess\n", "application_train.csv")
    csv_file("SK_ID_CURR,DESK,HOBBY\n2,A1,\n", "application_test.csv")
    applications_df = LoanTables(spark, str(tmp_path))["applications"]
    assert collect_tuples(applications_df, "sk_id_curr") == [
        (1, 0, "007", "chess"),
        (2, None, "A1", None),
    ]


def test_missing_table_error_names_expected_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bureau.parquet nor bureau.csv"):
        LoanTables(spark, str(tmp_path))["bureau"]


def test_existing_outputs_are_not_overwritten(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        workspace.materialize_parquet(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError, match="precious.txt"):
        workspace.require_outputs_absent(spark, str(tmp_path), "scores", "precious.txt")
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_intermediate_tables_are_materialized_in_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in workspace.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_spark)


def test_each_numeric_column_is_cast_once(spark, csv_file):
    df = read_csv(
        spark,
        csv_file("n,x,y\n1,2.5,NA\n2,-inf,3\n"),
        {"n": "int", "x": "double", "y": "float"},
    )
    assert get_executed_plan(df).count("try_cast(") == 3
    assert collect_tuples(df, "n") == [(1, 2.5, None), (2, -INF, 3.0)]
