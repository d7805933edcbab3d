from __future__ import annotations

import pytest

from creditloom.llm import jobs
from creditloom.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.support import assert_matches_sql, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_job_matches_exact_counts(spark, small_data):
    cleaned_df = jobs.texts_without_boilerplate(spark, small_data)
    assert_matches_sql(cleaned_df, small_data, "texts_without_boilerplate")
    assert not cleaned_df.where("n_lines_removed > 0").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_low_precision_sketches_fall_back_to_exact_counts(spark):
    occurrences_df = spark.range(1, 500).selectExpr(
        "id AS line", "explode(sequence(1, id)) AS n"
    )
    occurrences_df = occurrences_df.selectExpr("line", "concat(line, '-', n) AS site")
    result_df = find_boilerplate_lines(
        occurrences_df.union(occurrences_df), min_sites=200, sketch_bits=6
    )
    assert collect_tuples(result_df, "line") == [
        (line, 2 * line) for line in range(200, 500)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows(table):
    cases = [
        (1, "notice\nown\n\n  one site \nnotice", "a", "own\n\n  one site ", 2),
        (1, "same id\r\n\tnotice \r\nend\r\n", "b", "same id\r\nend\r\n", 1),
        (2, "one site\ntwo sites", "a", "one site\ntwo sites", 0),
        (2, "one site\ntwo sites", "a", "one site\ntwo sites", 0),
        (3, "two sites\nNotice\n", "b", "two sites\nNotice\n", 0),
        (4, "two sites\nnotice", None, "two sites", 1),
        (5, None, "a", None, 0),
        (6, "", "c", "", 0),
        (7, "notice\nlong\n" * 100_000, "a", "long\n" * 100_000, 100_000),
        (None, "notice", "", "", 1),
    ]
    documents_df = table(
        f"{DOCUMENT_SCHEMA}, line int, marks int",
        [(*case[:3], n, None) for n, case in enumerate(cases)],
    )
    assert collect_tuples(remove_boilerplate(documents_df, min_sites=3), "line") == [
        (doc_id, text, site, n, None, n_removed)
        for n, (doc_id, _, site, text, n_removed) in enumerate(cases)
    ]


def test_spare_copies_preserves_content_of_duplicate_articles(table):
    rows = [
        (n, "headline\n\nstory\nnotice" if n < 3 else f"own {n}\nnotice", str(n))
        for n in range(9)
    ]
    rows += [(9, "a reader quotes\nstory", "9"), (10, "headline\nstory\n!", "10")]
    result_df = remove_boilerplate(
        table(DOCUMENT_SCHEMA, rows), min_sites=3, spare_copies=True, count_column=None
    )
    expected = (
        ["headline\n\nstory"] * 3
        + [f"own {n}" for n in range(3, 9)]
        + ["a reader quotes", rows[10][1]]
    )
    assert [text for _, text, _ in collect_tuples(result_df, "doc_id")] == expected


def test_handles_empty_input(table):
    assert remove_boilerplate(table(DOCUMENT_SCHEMA, [])).isEmpty()
