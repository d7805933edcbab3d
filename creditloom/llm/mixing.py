"""Sample a corpus to target token shares by source, language and topic simultaneously, using only Spark SQL.

Iterative proportional fitting (IPF; Deming and Stephan, 1940) scales the sampling rate of each stratum (combination of
column values) until every marginal meets its target. Of all such mixtures, this one diverges least from the corpus.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    sequence,
    signum,
    to_json,
    try_divide,
    try_element_at,
    when,
)

from creditloom.llm.rows import restore_columns, stash_columns, deterministic_uniform
from creditloom.operators.joins import join_null_safe, skew_aware_join
from creditloom.sources.workspace import materialize

# Up to this many strata are fitted in a single partition, which avoids a shuffle between marginals.
MAX_UNSHUFFLED_CELLS = 100_000
ITERATIONS_PER_JOB = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to ``token_count ** exponent``: 1 preserves the distribution, 0 makes it uniform."""

    exponent: float


# Target distribution of one column: tempered, or explicit weights per value. Weights need not sum to 1.
MixtureTarget = TemperedTarget | Mapping[str | None, float]


def mix_documents(
    documents: DataFrame,
    targets: Mapping[str, MixtureTarget],
    *,
    budget: float,
    max_repeats: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
) -> DataFrame:
    """Sample about ``budget`` times the corpus's tokens, matching the target distribution of each target column.

    Adds ``rate``, the expected number of copies of the row (see ``compute_sampling_rates``), and a 1-based ``copy_no``.
    With the default ``max_repeats``, the rate is a probability and no row is repeated.

    The random draw depends only on the seed and the id, so it is reproducible on any cluster, and rows with equal or
    NULL ids share a draw. NULL is treated as a regular value in target columns. A NULL or negative token count is
    treated as 0; such a row is sampled at the rate of its stratum. Document text is not read. The two added columns
    overwrite any of the same name, and all other columns are preserved. Empty input returns no rows.
    """
    rates = compute_sampling_rates(
        documents,
        targets,
        budget=budget,
        max_repeats=max_repeats,
        tokens_column=tokens_column,
    )
    keyed_df = stash_columns(
        documents,
        cell=to_json(_stratum_key(targets)),
        draw=deterministic_uniform(f"mixture {seed}", id_column),
    )
    with_rates_df = skew_aware_join(
        keyed_df, rates.select(to_json("values").alias("cell"), "rate"), ["cell"]
    )
    n_copies = ceil(col("rate") - col("draw")).cast("int")
    sampled_df = with_rates_df.withColumn(
        "copy_no", explode(when(n_copies > 0, sequence(lit(1), n_copies)))
    )
    return restore_columns(sampled_df, rate=col("rate"), copy_no=col("copy_no"))


def compute_sampling_rates(
    documents: DataFrame,
    targets: Mapping[str, MixtureTarget],
    *,
    budget: float,
    max_repeats: float = 1.0,
    tokens_column: str = "n_tokens",
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> DataFrame:
    """Return one row per stratum with its target column ``values``, total ``tokens`` and sampling ``rate``.

    Rates are capped at ``max_repeats``; other strata with the same value compensate for a capped one. Values without a
    weight and strata without tokens get rate 0. Weights for values absent from the corpus are ignored.
    Fitting converges once every marginal is within ``tolerance`` of its target, as a fraction of the budget. If the
    targets are infeasible, fitting stops when the error no longer improves, and the remaining error is logged.
    """
    weights = [
        weight
        for target in targets.values()
        if isinstance(target, Mapping)
        for weight in target.values()
    ]
    if not targets or budget <= 0 or max_repeats <= 0 or min(weights, default=0) < 0:
        raise ValueError(
            "a mixture needs a target, a positive budget and repeat limit, and no negative weight"
        )
    token_sum = F.sum(greatest(col(tokens_column).cast("long"), lit(0)))
    strata = materialize(
        documents.groupBy(_stratum_key(targets).alias("values")).agg(
            token_sum.alias("tokens")
        ),
        "cells",
    )
    n_strata, n_tokens = strata.agg(count("*"), F.sum("tokens")).first()
    token_budget = budget * (n_tokens or 1)
    use_single_partition = n_strata <= MAX_UNSHUFFLED_CELLS

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if use_single_partition else df

    marginals = [
        _Marginal(position, target, use_single_partition)
        for position, target in enumerate(targets.values())
    ]
    strata = _add_target_tokens(
        coalesce_if_small(strata), marginals, token_budget
    ).withColumn("factor", signum("tokens") * budget)
    rate = least("factor", lit(float(max_repeats)))
    max_error = float("inf")
    for _ in range(0, max_sweeps, ITERATIONS_PER_JOB):
        for marginal in marginals * ITERATIONS_PER_JOB:
            scaled_factor = col("factor") * coalesce(
                try_divide(marginal.goal, marginal.supply), lit(0.0)
            )
            strata = marginal.with_supply(strata, rate).withColumn(
                "factor", least(scaled_factor, lit(1e100))
            )
        for marginal in marginals:
            strata = marginal.with_supply(strata, rate)
        errors = [
            F.abs(col(marginal.supply) - col(marginal.goal)) / token_budget
            for marginal in marginals
        ]
        strata = coalesce_if_small(
            materialize(
                strata.withColumn("gap", array_max(array(*errors))), "raked_cells"
            )
        )
        previous_error = max_error
        max_error = strata.agg(F.max("gap")).first()[0] or 0.0
        if max_error <= tolerance or previous_error - max_error <= tolerance / 10:
            break
    if max_error > tolerance:
        log.warning(
            "the corpus cannot meet all targets: one margin is off by %.2f%% of the budget",
            100 * max_error,
        )
    return strata.select("values", "tokens", rate.alias("rate"))


@dataclass(frozen=True)
class _Marginal:
    """The marginal constraint for one target column of the strata table."""

    position: int
    target: MixtureTarget
    few_cells: bool

    @property
    def goal(self) -> str:
        return f"goal_{self.position}"

    @property
    def supply(self) -> str:
        return f"supply_{self.position}"

    @property
    def value(self) -> Column:
        return col("values")[self.position]

    def with_supply(self, strata: DataFrame, rate: Column) -> DataFrame:
        """Add the marginal total: the expected tokens at ``rate``, summed over all strata with the same value.

        With millions of sources, a window would send all strata of one language to a single task. Large tables instead
        use a partial aggregation and materialize the totals, so AQE can broadcast or split the join based on its size.
        """
        expected_tokens = F.sum(col("tokens") * rate)
        if self.few_cells:
            return strata.withColumn(
                self.supply, expected_tokens.over(Window.partitionBy(self.value))
            )
        strata = materialize(
            strata.drop(self.supply).withColumn("value", self.value), "raked_cells"
        )
        totals = materialize(
            strata.groupBy("value").agg(expected_tokens.alias(self.supply)),
            "margin_totals",
        )
        return join_null_safe(strata, totals, ["value"]).drop("value")

    def weight(self, available_tokens: Column) -> Column:
        if isinstance(self.target, TemperedTarget):
            return F.pow(available_tokens, float(self.target.exponent))
        map_args = [
            lit(arg)
            for value, weight in self.target.items()
            if value is not None
            for arg in (value, weight)
        ]
        value_weight = try_element_at(
            create_map(*map_args).cast("map<string,double>"), self.value
        )
        return coalesce(
            when(self.value.isNull(), self.target.get(None, 0)).otherwise(value_weight),
            lit(0.0),
        )


def _add_target_tokens(
    strata: DataFrame, marginals: Sequence[_Marginal], token_budget: float
) -> DataFrame:
    """Add one column per marginal with the target token count for the stratum's value."""
    totals = []
    for marginal in marginals:
        strata = marginal.with_supply(strata, lit(1.0))
        available_tokens = col(marginal.supply)
        share_column = f"part_{marginal.position}"
        weight = when(
            available_tokens > 0, marginal.weight(available_tokens)
        ).otherwise(0.0)
        strata = strata.withColumns(
            {
                marginal.goal: weight,
                share_column: try_divide("tokens", available_tokens),
            }
        )
        totals.append(F.sum(col(marginal.goal) * col(share_column)))
    totals = strata.agg(*totals).first()
    target_tokens = [
        (col(m.goal) * (token_budget / (total or 1))).alias(m.goal)
        for m, total in zip(marginals, totals)
    ]
    return strata.select("values", "tokens", *target_tokens)


def _stratum_key(targets: Mapping[str, MixtureTarget]) -> Column:
    return array(*(col(name).cast("string") for name in targets))
