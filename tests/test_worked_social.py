"""Test encounters, dyads and social groups against hand-computed results."""

import math
import random
from collections import defaultdict
from itertools import combinations, permutations
from statistics import mean, pvariance

import pytest

from tests.rows import START, hour, create_tracks_df, collect_tuples
from trackframe.operators import social
from trackframe.operators.attraction import dyad_attraction

# Offset in hours from START to the first 64-hour bitmask boundary.
BLOCK_BOUNDARY_HOUR = -int(START.timestamp() // 3600) % 64


def create_hourly_df(spark, rows):
    return create_tracks_df(spark, rows).selectExpr(
        "ind", "date_trunc('hour', ts) AS hour_ts", "ts AS fix_ts", "x", "y"
    )


def test_encounter_thresholds_of_25_m_and_10_minutes_are_inclusive(spark):
    fixes = [
        ("A", 0, 0, 0),
        ("A", 0.1, 900, 0),
        ("B", 1 / 6, 15, 20),
        ("C", 0, -25.001, 0),
        ("D", -0.167, 0, 0),
    ]
    assert collect_tuples(social.encounters(create_tracks_df(spark, fixes))) == [
        ("A", hour(0), "B", hour(1 / 6), 25)
    ]


def test_dyads_association_and_bouts_across_bitmask_boundary(spark):
    rows_a = [("A", BLOCK_BOUNDARY_HOUR + h, 0, 0) for h in (-2, -1, 0, 1, 2, 63, 64)]
    rows_b = [
        ("B", BLOCK_BOUNDARY_HOUR + h, x, 0)
        for h, x in [(-0.75, 25), (0, 5), (1, 25.001), (2, 0), (3, 0), (64, 90)]
    ]
    hourly_df = create_hourly_df(spark, rows_a + rows_b)
    dyads = social.hourly_dyads(hourly_df)
    assert collect_tuples(dyads, "hour_ts", "dist_m", "lag_s") == [
        (hour(BLOCK_BOUNDARY_HOUR - 1), 25, 900),
        (hour(BLOCK_BOUNDARY_HOUR), 5, 0),
        (hour(BLOCK_BOUNDARY_HOUR + 2), 0, 0),
    ]
    assert collect_tuples(
        social.dyad_association(dyads, hourly_df),
        "hours_together",
        "hours_both",
        "association",
    ) == [(3, 5, 0.6)]
    assert collect_tuples(social.dyad_bouts(dyads)) == [
        ("A", "B", hour(BLOCK_BOUNDARY_HOUR - 1), hour(BLOCK_BOUNDARY_HOUR), 2, 15),
        ("A", "B", hour(BLOCK_BOUNDARY_HOUR + 2), hour(BLOCK_BOUNDARY_HOUR + 2), 1, 0),
    ]


def test_groups_are_connected_components_of_pairs_meeting_on_three_dates(spark):
    contact_hours = {"AB": [0, 24, 48], "BC": [1, 25, 49], "CD": [2, 3, 4, 26]}
    hourly_df = create_hourly_df(
        spark,
        [
            (ind, h, 0, 0)
            for pair, hours in contact_hours.items()
            for ind in pair
            for h in hours
        ],
    )
    assert collect_tuples(
        social.find_social_groups(social.hourly_dyads(hourly_df), hourly_df)
    ) == [("A", "A", 3, 1), ("B", "A", 3, 2), ("C", "A", 3, 1), ("D", "D", 1, 0)]


def test_attraction_distinguishes_joint_movement_from_shared_roost(spark):
    positions = {
        "A": [0, 100, 200],
        "B": [25, 100, 200, 0],
        "C": [900] * 3,
        "D": [900] * 3,
    }
    rows = [
        (ind, 24 * d, x, 0) for ind in positions for d, x in enumerate(positions[ind])
    ]
    # A different hour of day, month or year each forms a separate stratum.
    rows += [(ind, h, 500, 0) for ind in "CD" for h in (1, 24 * 30, 24 * 365)] + [
        ("A", 72, None, None)
    ]
    assert collect_tuples(dyad_attraction(create_hourly_df(spark, rows))) == [
        ("A", "B", 3, 1, 1, 3),
        ("C", "D", 6, 6, 0, 1),
    ]


def test_null_model_matches_exhaustive_permutations(spark, as_if_huge):
    rng = random.Random(1)
    hours = [24 * d + h for d in range(25, 36) for h in (0, 23)]
    tracks = {
        ind: {h: 20 * rng.randrange(6) for h in rng.sample(hours, 18)}
        for ind in "ABCDEF"
    }
    expected = []
    for ind_a, ind_b in combinations(tracks, 2):
        strata = defaultdict(list)
        for h in tracks[ind_a].keys() & tracks[ind_b].keys():
            strata[hour(h).month, hour(h).hour].append(h)
        close_pairs = {
            (h_a, h_b)
            for h_a, x in tracks[ind_a].items()
            for h_b in tracks[ind_b]
            if abs(x - tracks[ind_b][h_b]) <= 25
        }
        stratum_counts = [
            [len(close_pairs & {*zip(stratum, perm)}) for perm in permutations(stratum)]
            for stratum in strata.values()
        ]
        observed = sum(counts[0] for counts in stratum_counts)
        null_mean = sum(map(mean, stratum_counts))
        expected.append(
            pytest.approx(
                (
                    ind_a,
                    ind_b,
                    observed,
                    null_mean,
                    math.sqrt(sum(map(pvariance, stratum_counts))),
                    observed / null_mean,
                )
            )
        )
    rows = [(ind, h, x, 0) for ind in tracks for h, x in tracks[ind].items()]
    assert collect_tuples(dyad_attraction(create_hourly_df(spark, rows))) == expected
