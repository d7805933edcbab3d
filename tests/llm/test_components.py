from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.components import connected_components, union_components
from creditloom.llm.tasks import map_groups
from tests.support import session_settings, collect_tuples


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while unresolved_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unresolved_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_handles_chain_star_and_degenerate_edges(table):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    actual = dict(
        collect_tuples(
            connected_components(table("a long, b long", [*edges, (None, 7)]))
        )
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert actual == {node: label for node, label in expected.items() if node != label}


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_components_matches_brute_force(edges):
    roots = np.arange(20)
    for batch in np.array_split(np.array(edges, int).reshape(-1, 2), 2):
        union_components(roots, *batch.T)
    assert dict(enumerate(roots)) == brute_force_components(range(20), edges)


def test_map_groups_reassembles_groups_spanning_arrow_batches(spark):
    def count_rows(group):
        yield {"key": group["key"][:1], "n": [group.num_rows]}

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts_df = map_groups(
            spark.range(100).selectExpr("id % 4 AS key"),
            ["key"],
            count_rows,
            "key long, n long",
        )
        assert collect_tuples(counts_df, "key") == [(key, 25) for key in range(4)]
