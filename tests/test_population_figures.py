"""Check habitat preference and movement strategy silhouette scores against their definitions and a simulation."""

import numpy as np
import pytest

from tests.rows import create_df, collect_dicts, collect_rounded, run, collect_tuples
from trackframe.models.strategies import Z_SCORE_COLUMNS, compute_silhouettes
from trackframe.operators.habitats import habitat_preference

SELECTION_SCHEMA = (
    "habitat string, ind string, n_kept long, n_used long, available_share double"
)
CLUSTERED_SCHEMA = (
    "ind string, z_range double, z_shift double, z_social double, strategy int"
)


def test_preference_pools_years_per_bird_and_computes_std_error_across_birds(spark):
    rows = [
        ("park", "A", 50, 10, 0.1),
        ("park", "A", 50, 20, 0.1),
        ("park", "B", 100, 40, 0.1),
        ("park", "C", 50, 35, 0.2),
        ("road", "A", 100, 0, 0.5),
        ("road", "B", 100, 2, 0.5),
        ("road", "C", 100, 1, 0),
        ("lake", "A", 100, 90, 0.1),
        ("wood", "A", 100, 0, 0),
    ]
    # For the park, each bird's expected count is 10 and the selection ratio is 3.5, so the residuals are -5, +5 and 0.
    assert collect_rounded(
        habitat_preference(create_df(spark, SELECTION_SCHEMA, rows))
    ) == [
        ("lake", 1, 1, 90, 10, 9, None, None, None, "unclear"),
        ("park", 3, 3, 105, 30, 3.5, 0.2887, 2.2578, 4.7422, "preferred"),
        ("road", 2, 0, 2, 100, 0.02, 0.02, 0, 0.2741, "avoided"),
    ]
    assert (
        collect_tuples(habitat_preference(create_df(spark, SELECTION_SCHEMA, []))) == []
    )


def test_rounding_error_does_not_create_preference_at_full_availability(spark):
    rows = [
        ("city", ind, n_fixes, n_fixes, 1 - 1e-12)
        for ind, n_fixes in (("A", 100), ("B", 300), ("C", 70_000))
    ]
    assert collect_tuples(
        habitat_preference(create_df(spark, SELECTION_SCHEMA, rows)),
        "n_preferring",
        "verdict",
    ) == [(0, "unclear")]


@pytest.mark.parametrize("n_birds", [6, 60])
def test_false_positive_rate_is_near_five_percent_when_preferences_average_out(
    spark, n_birds
):
    rng = np.random.default_rng(0)
    shape = (1000, n_birds)
    n_kept = rng.integers(200, 600, shape)
    available_share = rng.uniform(0.1, 0.3, shape)
    n_used = rng.binomial(n_kept, available_share * rng.uniform(0.2, 1.8, shape))
    rows = [
        (str(idx[0]), str(idx[1]), n_kept[idx], n_used[idx], available_share[idx])
        for idx in np.ndindex(shape)
    ]
    assert (
        25
        <= habitat_preference(create_df(spark, SELECTION_SCHEMA, rows))
        .where("verdict != 'unclear'")
        .count()
        <= 80
    )


def test_study_preference_matches_estimate_from_per_bird_totals(study):
    fix_counts = (
        run(study, "home_range_polygons")
        .select("ind", "life_year", "n_kept")
        .toPandas()
    )
    yearly = (
        run(study, "habitat_selection")
        .toPandas()
        .merge(fix_counts)
        .query("available_share > 0")
    )
    bird_totals = (
        yearly.assign(expected=yearly.n_kept * yearly.available_share)
        .groupby(["habitat", "ind"])
        .sum()
    )
    actual = collect_dicts(run(study, "habitat_preference"))
    assert sorted(row["habitat"] for row in actual) == sorted(set(yearly.habitat)) != []
    for row in actual:
        used, expected = (
            bird_totals.loc[row["habitat"], ["n_used", "expected"]].to_numpy().T
        )
        n, ratio = len(used), used.sum() / expected.sum()
        std_error = (
            np.sqrt(((used - ratio * expected) ** 2).sum() / (n * (n - 1)))
            / expected.mean()
            if n > 1
            else None
        )
        assert (
            row["n_individuals"],
            row["selection_ratio"],
            row["std_error"],
        ) == pytest.approx((n, ratio, std_error))


def assert_silhouettes_match_brute_force(
    actual: list[tuple], rows: list[tuple]
) -> None:
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert [row[:2] for row in actual] == [(row[0], row[4]) for row in rows]
    for point, (_, label, neighbour_label, silhouette) in zip(points, actual):
        sq_distances, n_others = ((points - point) ** 2).sum(axis=1), (
            labels == label
        ).sum() - 1
        inter_dist, nearest_label = min(
            (sq_distances[labels == other].mean(), other)
            for other in set(labels) - {label}
        )
        intra_dist = (
            sq_distances[labels == label].sum() / n_others if n_others else inter_dist
        )
        assert (neighbour_label, silhouette) == pytest.approx(
            (nearest_label, (inter_dist - intra_dist) / max(inter_dist, intra_dist))
        )


def test_silhouettes_match_brute_force(spark):
    rng = np.random.default_rng(1)
    labels = [*rng.integers(3, size=89).tolist(), 3]
    rows = [
        (f"{i:03}", *rng.normal(label, 1, 3), label) for i, label in enumerate(labels)
    ]
    assert_silhouettes_match_brute_force(
        collect_tuples(compute_silhouettes(create_df(spark, CLUSTERED_SCHEMA, rows))),
        rows,
    )


def test_silhouettes_are_null_for_single_cluster(spark):
    single_cluster = create_df(
        spark, CLUSTERED_SCHEMA, [("A", 0, 0, 0, 0), ("B", 0, 0, 0, 0)]
    )
    assert collect_tuples(compute_silhouettes(single_cluster)) == [
        ("A", 0, None, None),
        ("B", 0, None, None),
    ]
    assert collect_tuples(compute_silhouettes(single_cluster.limit(0))) == []


def test_study_strategy_silhouettes_match_brute_force(study):
    rows = collect_tuples(
        run(study, "movement_strategies"), "ind", *Z_SCORE_COLUMNS, "strategy"
    )
    assert_silhouettes_match_brute_force(
        collect_tuples(run(study, "strategy_silhouettes")), rows
    )
