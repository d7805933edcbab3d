"""Look up jobs and their equivalent SQL queries by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Iterable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from creditloom.plans.evaluation import default_rates, scores
from creditloom.plans.features import histories, matrices, model_inputs
from creditloom.plans.maintenance import (
    bureau_reports,
    loading,
    previous_files,
    rescoring,
)
from creditloom.plans.profiling import audits, charts, estimates, overview
from creditloom.plans.training import (
    cross_validation,
    experiments,
    holdout,
    saved_models,
    scoring_jobs,
)
from creditloom.streaming import applications, bureau_feed
from creditloom.streaming import histories as history_streams

JOB_MODULES = (
    loading,
    previous_files,
    bureau_reports,
    overview,
    audits,
    charts,
    estimates,
    histories,
    matrices,
    model_inputs,
    scores,
    default_rates,
    holdout,
    cross_validation,
    saved_models,
    scoring_jobs,
    rescoring,
    experiments,
    history_streams,
    bureau_feed,
    applications,
)


def discover_jobs(
    modules: Iterable[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def find_sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_equivalent_sql(name: str) -> str:
    """Load a job's equivalent DuckDB query over the source tables, inlining each ``${other}`` file as a subquery."""
    template = find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_equivalent_sql(match[1])})", template
    )
