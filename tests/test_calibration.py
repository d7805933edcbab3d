"""Tests for calibration of predicted versus observed default rates, using hand-computed expected values."""

from __future__ import annotations

import pytest

from creditloom.operators.metrics import calibration_bands
from tests.support import collect_tuples

SCORE_SCHEMA = "sk_id_curr long, target long, score double"


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, 1, 0.0)], [(1, None, 1)])]
)
def test_calibration_handles_empty_input_and_zero_variance_bands(table, rows, expected):
    result_df = calibration_bands(
        table(SCORE_SCHEMA, rows), "sk_id_curr", "score", "target"
    )
    assert (
        collect_tuples(result_df.select("band", "z_score", "brier_score")) == expected
    )
