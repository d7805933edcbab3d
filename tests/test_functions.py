"""Tests for row-level SQL expressions against hand-computed values."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from creditloom.functions import arithmetic, csv_text, flags, missing
from creditloom.functions.sql import literal, quoted
from tests.support import INF, NAN, session_settings


@pytest.fixture
def evaluate(table):
    return lambda expression, schema, rows: [
        row[0] for row in table(schema, rows).selectExpr(expression).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_preserves_numerator_sign(spark, evaluate, ansi):
    rows = [
        (6, 3),
        (5, 0),
        (-5, 0),
        (5, -0.0),
        (0, 0),
        (5, None),
        (None, 0),
        (NAN, 0),
        (1, NAN),
        (INF, INF),
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(arithmetic.ratio("a", "b"), "a double, b double", rows)
    assert actual == [2, INF, -INF, INF, None, None, None, None, None, None]


def test_ratio_can_return_null_instead_of_infinity(evaluate):
    assert evaluate(
        arithmetic.ratio("a", "b", keep_infinity=False),
        "a int, b int",
        [(5, 0), (1, 4)],
    ) == [None, 0.25]


def test_arithmetic_uses_double_precision(evaluate):
    assert evaluate(
        arithmetic.difference("a", "b"), "a float, b float", [(2.0**24, -1.0)]
    ) == [2**24 + 1]
    assert evaluate(
        arithmetic.difference("a", "b"), "a int, b int", [(2**31 - 1, -1)]
    ) == [2**31]


def test_smoothed_ratio(evaluate):
    rows = [(0, 0), (49, 99), (3, -1), (None, 1)]
    assert evaluate(arithmetic.smoothed_ratio("a", "b"), "a float, b float", rows) == [
        1,
        0.5,
        INF,
        None,
    ]


def test_implied_interest_rate(evaluate):
    rows = [(110, 10, 1000), (110, 0, 1000), (110, 10, 0), (110, 0, 0)]
    actual = evaluate(
        arithmetic.implied_interest_rate("a", "n", "c"),
        "a float, n float, c float",
        rows,
    )
    assert actual == [pytest.approx(0.01), -INF, INF, None]


def test_row_statistics_skip_missing_values(evaluate):
    schema = "a double, b double, c double"
    rows = [(0.2, 0.4, 0.6), (0.1, NAN, 0.5), (0.7, None, None), (None, None, NAN)]
    assert evaluate(arithmetic.row_mean("abc"), schema, rows) == pytest.approx(
        [0.4, 0.3, 0.7, None]
    )
    assert evaluate(arithmetic.row_std("abc"), schema, rows) == pytest.approx(
        [0.2, 0.08**0.5, None, None]
    )


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [
        ({"above": 0}, [0, 1, 1, 1, 1, 0, 0]),
        ({"above": 0, "below": 120}, [0, 1, 1, 0, 0, 0, 0]),
        ({"at_least": 120}, [0, 0, 0, 1, 1, 0, 0]),
        ({"above": 120}, [0, 0, 0, 0, 1, 0, 0]),
    ],
)
def test_threshold_flags_are_zero_for_missing_values(evaluate, bounds, expected):
    rows = [(days,) for days in (0, 1, 119, 120, 121, None, NAN)]
    assert (
        evaluate(flags.threshold_flag("days", **bounds), "days double", rows)
        == expected
    )


def test_threshold_flag_requires_a_bound():
    with pytest.raises(ValueError, match="at least one bound"):
        flags.threshold_flag("days")


def test_code_flags_match_exactly(evaluate):
    rows = [(code,) for code in ("1", "C", " 1", "c", "", None)]
    assert evaluate(flags.code_flag("code", ["1", "C"]), "code string", rows) == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_sentinel_to_null_and_is_finite(evaluate):
    rows = [(value,) for value in (365243, -100, INF, -INF, NAN, None)]
    assert evaluate(missing.sentinel_to_null("x", 365243), "x float", rows)[:2] == [
        None,
        -100,
    ]
    assert evaluate(missing.is_finite("x"), "x float", rows) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "100%\\_", "", 3, -0.1, 1e-300, -INF, True, None]
)
def test_sql_literals_round_trip(evaluate, value):
    assert evaluate(literal(value), "x int", [(1,)]) == [value]


def test_quoted_escapes_special_characters_in_identifiers(table):
    assert (
        table("x int", [(1,)]).toDF("a.b `c`").selectExpr(quoted("a.b `c`")).first()[0]
        == 1
    )


@settings(
    max_examples=10,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é🚲', max_size=5), min_size=2, max_size=4),
        min_size=10,
        max_size=30,
    )
)
def test_split_fields_round_trips_csv_writer_output(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = [(line,) for line in buffer.getvalue().splitlines()]
    assert evaluate(csv_text.split_fields("line"), "line string", lines) == records


def test_split_fields_returns_null_for_malformed_quoting(evaluate):
    # Synthetic, deliberately malformed CSV lines.
    lines = [(line,) for line in ('a,"b', 'a"b,c', '"a"b,c', '"a"",b', ' "a",b')]
    assert evaluate(csv_text.split_fields("line"), "line string", lines) == [None] * 5


def test_split_fields_does_not_truncate_long_fields_or_lines(evaluate):
    line = '"' + 'x"",' * 50_000 + '"' + ",1" * 50_000
    assert evaluate(csv_text.split_fields("line"), "line string", [(line,)]) == [
        ['x",' * 50_000] + ["1"] * 50_000
    ]


def test_classify_field_with_strict_and_lenient_parsers(evaluate):
    expected_types = {
        "NA": ("missing", "missing"),
        "": ("missing", "missing"),
        "+007": ("integer", "integer"),
        "9223372036854775807": ("integer", "integer"),
        "9223372036854775808": ("decimal", "decimal"),
        "1.": ("decimal", "decimal"),
        "-.5e-3": ("decimal", "decimal"),
        " 1": ("text", "integer"),
        "1.5 ": ("text", "decimal"),
        "-Infinity": ("text", "decimal"),
        "12d": ("text", "text"),
        "NAN": ("text", "text"),
        "1 000": ("text", "text"),
    }
    for index, parser in enumerate([csv_text.parse_exactly, csv_text.parse_loosely]):
        actual = evaluate(
            csv_text.classify_field("text", parser),
            "text string",
            [(text,) for text in expected_types],
        )
        assert actual == [expected[index] for expected in expected_types.values()]
