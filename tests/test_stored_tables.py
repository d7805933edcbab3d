"""Tests for jobs that persist tables: stored output, idempotent reruns and crash recovery."""

from __future__ import annotations

from pathlib import Path

import pytest

from creditloom.catalog import discover_jobs
from creditloom.operators.incremental import (
    refresh_summary,
    read_group_rows,
    upsert_newer,
)
from creditloom.plans.features.model_inputs import (
    model_input_tables,
    prepare_application_inputs,
)
from creditloom.plans.maintenance.bureau_reports import (
    refresh_bureau_profile,
    get_or_create_loans_table,
)
from creditloom.sources import keyed_table
from creditloom.sources.appended_table import AppendOnlyTable
from creditloom.sources.deliveries import parse_lines
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.tables import LoanTables
from tests.awkward_data import generate_edge_case_rows, write_tables
from tests.support import assert_matches_sql, collect_tuples

# (job name, source table that arrives in two batches, path fragment of the write that crashes in the second run)
RERUN_CASES = [
    ("ingest_previous_csv", "previous_csv_files", "/deliveries/"),
    ("quarantined_previous_lines", "previous_csv_files", "/deliveries/"),
    ("previous_profile_from_files", "previous_csv_files", "/history/"),
    ("upsert_bureau_updates", "bureau_updates", "/loans/"),
]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_upserts_deletes_and_compaction(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path), "id", compact_after=3)
    expected = {}
    for step in range(8):
        rows = {step % 3: step, 10 + step: None}
        deleted_keys = [9 + step] if step % 2 else []
        target.upsert(
            table("id int, x int", rows.items()),
            replacing=table("id int", [(k,) for k in [*rows, *deleted_keys]]),
        )
        expected = {
            key: value
            for key, value in (expected | rows).items()
            if key not in deleted_keys
        }
        assert collect_tuples(target.read(), "id") == sorted(expected.items())
    assert len(list(tmp_path.glob("*snapshot*.done"))) == 3
    assert collect_tuples(spark.read.parquet(target.compact()), "id") == sorted(
        expected.items()
    )


def test_upsert_writes_only_upserted_rows(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path), "id")
    target.upsert(spark.range(1000))
    version = target.version()
    assert target.changes_since(version) is None
    target.upsert(table("id bigint", [(5,)]))
    assert collect_tuples(target.changes_since(version)) == [(5,)]
    assert target.read().count() == 1000


def extract_partition_ids(paths) -> set[str]:
    return {
        str(path).rpartition("key_partition=")[2].partition("/")[0]
        for path in paths
        if "key_part" in str(path)
    }


def test_small_batch_reads_and_rewrites_only_affected_partition(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_PARTITION", 100)
    target = KeyedTable(spark, str(tmp_path), "id", compact_after=2)
    target.upsert(spark.range(1000).selectExpr("id", "0 AS x"))
    mtimes_before = get_file_mtimes(tmp_path)
    for x in (1, 2, 3):
        target.upsert(table("id bigint, x int", [(5, x)]))

    reopened = KeyedTable(spark, str(tmp_path), "id")
    new_paths = get_file_mtimes(tmp_path).keys() - mtimes_before.keys()
    partition_ids = extract_partition_ids(
        reopened.read(near=table("id int", [(5,)])).inputFiles()
    )
    assert (reopened.n_partitions, len(partition_ids)) == (10, 1)
    assert (
        extract_partition_ids(new_paths)
        == extract_partition_ids(path for path in new_paths if "snapshot" in str(path))
        == partition_ids
    )
    expected = [(key, 3 * (key == 5)) for key in range(1000)]
    assert collect_tuples(reopened.read(), "id") == expected
    assert (
        collect_tuples(spark.read.parquet(reopened.compact()).select("id", "x"), "id")
        == expected
    )


def test_summary_refresh_reads_only_affected_groups_when_group_key_changes(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_PARTITION", 100)
    loans = KeyedTable(spark, str(tmp_path / "loans"), "id")
    summary = KeyedTable(spark, str(tmp_path / "n"), "owner")
    loans.upsert(
        spark.range(800).selectExpr(
            "id", "id % 400 AS owner", "0 AS day", "bigint(NULL) AS former_owner"
        )
    )
    scanned_partition_counts = []

    def count_by_owner(df):
        scanned_partition_counts.append(len(extract_partition_ids(df.inputFiles())))
        return df.groupBy("owner").count()

    refresh_summary(summary, loans, count_by_owner)
    for update in [(1, 2, 1), (401, 999, 1)]:
        upsert_newer(
            loans,
            table("id bigint, owner bigint, day int", [update]),
            ["day"],
            remember=["owner"],
        )
        refresh_summary(summary, loans, count_by_owner)
    assert scanned_partition_counts[0] == 8 and max(scanned_partition_counts[1:]) <= 2
    assert dict(collect_tuples(summary.read())) == {
        owner: 2 for owner in range(400) if owner != 1
    } | {2: 3, 999: 1}


def test_append_is_idempotent_and_compacts_batches(spark, table, tmp_path):
    for batch_id in [0, 1, 2, 2, 1, 3]:
        target = AppendOnlyTable(spark, str(tmp_path), compact_after=3)
        target.append(
            batch_id, lambda batch_id=batch_id: table("id int", [(batch_id,)])
        )
    assert collect_tuples(target.read(), "id") == [(0,), (1,), (2,), (3,)]
    assert len(target.read().inputFiles()) == 2


def test_uncommitted_upsert_is_not_visible(spark, table, tmp_path, crash_before_commit):
    target = KeyedTable(spark, str(tmp_path), "id")
    target.upsert(table("id int, x int", [(1, 1)]))
    crash_before_commit("changes")
    with pytest.raises(RuntimeError, match="simulated crash"):
        target.upsert(table("id int, x int", [(1, 2)]))
    target.upsert(table("id int, x int", [(3, 3)]))
    assert collect_tuples(target.read(), "id") == [(1, 1), (3, 3)]


@pytest.mark.parametrize(("name", "feed", "crash_at"), RERUN_CASES)
def test_rerun_is_idempotent_after_out_of_order_data_and_crash(
    spark, tmp_path, crash_before_commit, name, feed, crash_at
):
    job = discover_jobs()[name]
    rows = generate_edge_case_rows()
    output_dir = tmp_path / "out"
    job(
        spark,
        write_tables(
            tmp_path / "part", rows | {feed: rows[feed][len(rows[feed]) // 2 :]}
        ),
        str(output_dir),
    )
    full_data_dir = write_tables(tmp_path / "whole", rows)
    crash_before_commit(crash_at)
    with pytest.raises(RuntimeError, match="simulated crash"):
        job(spark, full_data_dir, str(output_dir))

    assert_matches_sql(job(spark, full_data_dir, str(output_dir)), full_data_dir, name)
    mtimes_before = get_file_mtimes(output_dir)
    job(spark, full_data_dir, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


def test_refresh_handles_reassigned_loan_and_rewrites_only_affected_applicants(
    spark, tmp_path, crash_before_commit
):
    def make_loan(loan_id, applicant_id, days_credit_update, **extra_fields):
        return {
            "sk_id_bureau": loan_id,
            "sk_id_curr": applicant_id,
            "days_credit_update": days_credit_update,
            **extra_fields,
        }

    rows = {
        "bureau": [make_loan(10, 1, -5), make_loan(20, 2, -5), make_loan(30, 3, -5)],
        "bureau_balance": [
            {"sk_id_bureau": 10, "status": "5"},
            {"sk_id_bureau": 40, "status": "0"},
        ],
        "bureau_updates": [
            make_loan(10, 2, -5, update_id=1),
            make_loan(30, 9, -6, update_id=2),
            make_loan(40, 4, -9, update_id=3),
        ],
    }
    data_dir = write_tables(tmp_path / "data", rows)
    output_dir = tmp_path / "out"
    crash_before_commit("/profile/00000002")
    with pytest.raises(RuntimeError, match="simulated crash"):
        refresh_bureau_profile(spark, data_dir, str(output_dir))

    profile_df = refresh_bureau_profile(spark, data_dir, str(output_dir))
    result_df = profile_df.select(
        "sk_id_curr",
        "bureau_sk_id_bureau_count",
        "bureau_bal_sk_id_curr_count",
        "refreshed",
    )
    assert collect_tuples(result_df, "sk_id_curr") == [
        (2, 2, 1, True),
        (3, 1, None, False),
        (4, 1, 1, True),
    ]
    changes_df = KeyedTable(
        spark, str(output_dir / "profile"), "sk_id_curr"
    ).changes_since(0)
    assert collect_tuples(changes_df.select("sk_id_curr"), "sk_id_curr") == [
        (1,),
        (2,),
        (4,),
    ]

    mtimes_before = get_file_mtimes(output_dir)
    refresh_bureau_profile(spark, data_dir, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


def test_parse_lines_matches_columns_by_name_and_preserves_line_numbers(table):
    # Synthetic CSV with deliberately malformed lines.
    lines = [
        'NOTE,extra,"id",ID',
        '" a,""b"" ",?,1,x',
        "",
        '"NA",?,+2,x',
        "c,?,NA,x",
        "c,?,3",
        'c",?,4,x',
    ]
    parsed_df = parse_lines(
        table("file_id bigint, csv_text string", [(7, "\r\n".join(lines)), (8, None)]),
        {"id": "int", "amount": "float", "note": "string"},
    )
    assert collect_tuples(
        parsed_df.where("problem IS NULL").drop("line", "problem"), "line_no"
    ) == [
        (7, 2, 1, None, ' a,"b" '),
        (7, 4, 2, None, None),
    ]
    assert collect_tuples(
        parsed_df.where("problem IS NOT NULL").select("line_no", "line", "problem"),
        "line_no",
    ) == [
        (5, lines[4], "id is missing or not a valid int"),
        (6, lines[5], "wrong number of fields"),
        (7, lines[6], "broken quoting"),
    ]


def test_prepared_inputs_are_flat_and_have_no_missing_values(
    spark, tiny_data, tmp_path
):
    prepare_application_inputs(spark, tiny_data, str(tmp_path))
    train_df, test_df, report_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("train", "test", "null_report")
    )
    assert (len(train_df.columns), test_df.columns) == (
        122,
        [name for name in train_df.columns if name != "target"],
    )
    missing_counts = dict(collect_tuples(report_df.groupBy("stage").sum("n_missing")))
    assert missing_counts["before"] > 0 == missing_counts["after"]


def test_model_input_tables_are_flat_and_numeric(spark, tiny_data, tmp_path):
    model_input_tables(spark, tiny_data, str(tmp_path))
    train_df, test_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("train", "test")
    )
    assert (len(train_df.columns), test_df.columns) == (
        448,
        [name for name in train_df.columns if name != "target"],
    )
    assert {data_type for _, data_type in train_df.dtypes} == {
        "int",
        "bigint",
        "double",
    }


def test_multi_partition_initial_load_is_written_once(
    spark, tiny_data, tmp_path, monkeypatch
):
    tables = LoanTables(spark, tiny_data)
    expected = collect_tuples(
        tables["bureau"].select("sk_id_bureau", "sk_id_curr"), "sk_id_bureau"
    )
    monkeypatch.setattr(keyed_table, "ROWS_PER_PARTITION", len(expected) // 3 + 1)
    loans = get_or_create_loans_table(tables, str(tmp_path))
    assert (loans.version(), loans.n_partitions) == (1, 3)
    assert (
        collect_tuples(
            loans.read().select("sk_id_bureau", "sk_id_curr"), "sk_id_bureau"
        )
        == expected
    )
    with pytest.raises(FileExistsError):
        loans.create(loans.read())


@pytest.mark.parametrize(("n_groups", "is_copied"), [(2, True), (40, False)])
def test_group_partitioned_copy_is_created_only_when_reading_few_groups(
    spark, tmp_path, monkeypatch, n_groups, is_copied
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_PARTITION", 50)
    source = KeyedTable(spark, str(tmp_path), "id")
    source.upsert(spark.range(200).selectExpr("id", "id DIV 2 AS owner"))
    result_df = read_group_rows(source, spark.range(n_groups).toDF("owner"))
    assert collect_tuples(result_df.select("id", "owner"), "id") == [
        (key, key // 2) for key in range(2 * n_groups)
    ]
    assert (tmp_path / "by_owner").exists() == is_copied


@pytest.mark.parametrize("n_rows", [600, 1800])
def test_summary_task_size_is_bounded_with_skewed_group_key(
    spark, tmp_path, monkeypatch, n_rows
):
    monkeypatch.setattr("creditloom.operators.incremental.ROWS_PER_SUMMARY_TASK", 100)
    source = KeyedTable(spark, str(tmp_path / "a"), "id")
    summary = KeyedTable(spark, str(tmp_path / "b"), "owner")
    source.upsert(
        spark.range(n_rows, numPartitions=1).selectExpr(
            "id", "if(id % 2 = 0, 0, id % 200) AS owner"
        )
    )
    task_sizes = []

    def count_by_owner(df):
        task_sizes_df = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        task_sizes.extend(size for _, size in collect_tuples(task_sizes_df))
        return df.groupBy("owner").count()

    refresh_summary(summary, source, count_by_owner)
    assert max(task_sizes) <= 150
    assert collect_tuples(summary.read(), "owner") == [
        (0, n_rows // 2),
        *((key, n_rows // 200) for key in range(1, 200, 2)),
    ]


def test_partition_is_split_into_multiple_files_for_parallel_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_FILE", 100)
    target = KeyedTable(spark, str(tmp_path), "id")
    target.upsert(spark.range(400, numPartitions=1))
    assert (len(target.read().inputFiles()), target.read().count()) == (4, 400)
