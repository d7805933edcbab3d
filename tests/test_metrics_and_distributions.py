from __future__ import annotations

import numpy as np
import pytest

from creditloom.operators import joins
from creditloom.operators.distributions import Distribution
from creditloom.operators.metrics import (
    class_counts,
    compare_distributions,
    roc_auc,
    roc_points,
    score_bands,
)
from tests.support import (
    INF,
    NAN,
    collect_by_key,
    pairwise_auc,
    get_executed_plan,
    collect_tuples,
)


@pytest.fixture
def distribution(table):
    def build_distribution(**groups):
        rows = [(name, value) for name, values in groups.items() for value in values]
        return Distribution.exact(table("g string, value double", rows), ["g"])

    return build_distribution


def test_auc_counts_ties_as_half_and_ignores_missing_scores(table):
    df = table(
        "y int, s double", [(0, 0.1), (0, 0.4), (1, 0.4), (1, INF), (1, None), (0, NAN)]
    )
    assert collect_tuples(roc_auc(class_counts(df, [], "s", "y"), [])) == [
        (2, 2, 0.875)
    ]


def test_auc_across_partitions_matches_pairwise_auc(table, as_if_large):
    rng = np.random.default_rng(0)
    rows = [
        (min(n % 9, 2), int(rng.random() < 0.3), float(rng.integers(300)))
        for n in range(3000)
    ]
    rows += [(None, 1, 2.0), (None, 0, 1.0), (3, 1, 0.0), (4, 1, 0.0), (4, 0, -0.0)]
    actual = collect_by_key(
        roc_auc(
            class_counts(table("g int, y int, s double", rows), ["g"], "s", "y"), ["g"]
        ),
        "g",
    )
    assert actual.pop(3)["auc"] is None
    assert actual.keys() == {None, 0, 1, 2, 4}
    for group, result in actual.items():
        _, labels, scores = zip(*(row for row in rows if row[0] == group), strict=True)
        assert result["auc"] == pytest.approx(pairwise_auc(labels, scores), rel=1e-12)


def test_auc_does_not_overflow_with_large_pair_counts(table):
    counts_df = table(
        "value double, n_bad bigint, n_good bigint",
        [(0.0, 10**12, 3 * 10**12), (1.0, 3 * 10**12, 10**12)],
    )
    assert roc_auc(counts_df, []).first().auc == pytest.approx(0.75)


def test_tied_scores_produce_a_single_roc_point(table):
    df = table("y int, s double", [(1, 0.1), (1, 0.4), (0, 0.4), (0, 0.9)])
    expected = [(0.1, 1, 0, 0.5, 0), (0.4, 2, 1, 1, 0.5), (0.9, 2, 2, 1, 1)]
    assert (
        collect_tuples(roc_points(class_counts(df, [], "s", "y")), "cutoff") == expected
    )


def test_score_bands_break_ties_by_key(table, as_if_large):
    df = table("id int, y int, s double", [(n, int(n < 3), 0.5) for n in range(10)])
    assert collect_tuples(
        score_bands(df, "id", "s", "y", n_bands=4).select("band", "n_rows", "n_bad"),
        "band",
    ) == [
        (1, 3, 3),
        (2, 2, 0),
        (3, 3, 0),
        (4, 2, 0),
    ]


def test_compare_distributions_of_two_samples(table):
    rows = [(True, value) for value in (1, 2, 2, 3, None)] + [
        (False, value) for value in (2, INF, NAN, NAN)
    ]
    assert collect_tuples(
        compare_distributions(table("old boolean, value double", rows), [], "old")
    ) == [(4, 2, 0.2, 0.5, 0.5)]


def test_histogram_includes_upper_edge_and_pads_zero_width_range(distribution):
    bins_df = distribution(
        spread=[*range(11), None, NAN, INF], constant=[3, 3], nothing=[None]
    ).histogram()
    rows = bins_df.orderBy("bin_no").collect()
    counts = {
        name: [row.n_rows for row in rows if row.g == name]
        for name in {row.g for row in rows}
    }
    assert counts == {"spread": [1] * 9 + [2], "constant": [0] * 5 + [2] + [0] * 4}
    assert collect_tuples(
        bins_df.where("g = 'constant'").selectExpr("min(bin_low)", "max(bin_high)")
    ) == [(2.5, 3.5)]


def test_box_plot_statistics_and_outliers(table, distribution):
    values = [1, 2, 3, 4, 100]
    dist = distribution(a=values)
    assert collect_tuples(dist.box()) == [("a", 5, 2, 3, 4, 1, 4, 0, 1)]
    candidates_df = table(
        "g string, value double", [("a", value) for value in (-1.5, -1, 7, 100, INF)]
    )
    assert collect_tuples(dist.outliers(candidates_df), "value") == [
        ("a", -1.5, "low", -1),
        ("a", 100, "high", 7),
    ]


def test_quartiles_histogram_and_kde_across_partitions_match_numpy(
    distribution, as_if_large
):
    values = np.append(
        np.random.default_rng(1).lognormal(size=1500).round(2), [5.0] * 701
    )
    dist = distribution(a=values.tolist())
    box = dist.box().first()
    assert [box.q1, box.median, box.q3] == pytest.approx(
        np.percentile(values, [25, 50, 75]), rel=1e-12
    )

    bin_densities = [
        row.density for row in dist.density_histogram().orderBy("bin_no").collect()
    ]
    n_bins = min(50, len(np.histogram_bin_edges(values, "fd")) - 1)
    assert bin_densities == pytest.approx(np.histogram(values, n_bins, density=True)[0])

    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    expected_kde = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    actual_kde = np.array(
        collect_tuples(dist.kernel_density().select("x", "density"), "x")
    )
    np.testing.assert_allclose(
        actual_kde, np.column_stack([grid, expected_kde]), rtol=1e-9
    )


def test_zero_iqr_falls_back_to_square_root_rule(distribution):
    dist = distribution(peaked=[0] * 23 + [9], constant=[4] * 9)
    assert dict(collect_tuples(dist.density_histogram().groupBy("g").count())) == {
        "peaked": 4,
        "constant": 3,
    }
    assert dict(collect_tuples(dist.kernel_density().groupBy("g").count())) == {
        "peaked": 200
    }


def test_high_cardinality_groups_are_joined_without_broadcast(
    table, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SUMMARY_ROWS", 1)
    box_stats_df = Distribution.exact(
        table("g int, value double", [(None, 1), (None, 3), (1, 5)]), ["g"]
    ).box()
    assert "Broadcast" not in get_executed_plan(box_stats_df)
    assert collect_tuples(box_stats_df.select("g", "median"), "g") == [
        (None, 2),
        (1, 5),
    ]
