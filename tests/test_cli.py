from __future__ import annotations

import inspect

import pytest

from creditloom.catalog import discover_jobs
from creditloom.cli import build_parser, main


@pytest.mark.parametrize("name", [None, *discover_jobs()])
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"] if name else ["--help"])
    assert ("data_dir" if name else "matrix_full") in capsys.readouterr().out


def test_job_runs_with_options_and_saves_result(spark, tiny_data, tmp_path, capsys):
    options = [
        "--table",
        "bureau",
        "--key",
        "credit_kind",
        "--prefix",
        "by_",
        "--measures",
        '{"amt_annuity": ["max"]}',
    ]
    main(
        [
            "card_aggregates_by_spec",
            tiny_data,
            *options,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert "by_amt_annuity_max" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "credit_kind",
        "by_amt_annuity_max",
    ]
