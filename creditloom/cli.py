"""Command-line interface: ``python -m creditloom JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import SparkSession

from creditloom.catalog import JOB_MODULES, discover_jobs
from creditloom.session import create_local_session
from creditloom.sources.workspace import materialize_parquet


def _count_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def _amount_or_all(text: str) -> float | None:
    return None if text == "all" else float(text)


# Maps a job parameter's type annotation to its ``add_argument`` options.
_ARGPARSE_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "int | None": {"type": _count_or_all, "metavar": "N|all"},
    "float": {"type": float},
    "float | None": {"type": _amount_or_all, "metavar": "X|all"},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
    "Measures": {"type": json.loads, "metavar": "JSON"},
}


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of the job's keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Credit-risk features and scores on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of the source tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="also write the returned table there, as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: %(default)s)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, using the ``spark-submit`` session if there is one and a local session otherwise."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)

    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    spark = (
        SparkSession.builder.appName(job.__name__).getOrCreate()
        if is_spark_submit
        else create_local_session()
    )
    result = job(spark, **options)
    (materialize_parquet(result, save_path) if save_path else result).show(num_rows)
