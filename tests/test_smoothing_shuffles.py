"""Smoothing shuffles a normal-sized track once; only long tracks need extra shuffles."""

from unittest import mock

from tests.comparison import assert_same_rows
from tests.shuffles import sum_shuffle_metric
from trackframe.models import smoothing


def create_stationary_tracks(spark):
    return spark.range(120).selectExpr(
        "if(id < 90, 'long', string(id % 3)) AS ind",
        "timestamp_seconds(id * 600) AS ts",
        "5 * sin(id) AS x",
        "5 * cos(3 * id) AS y",
        "1D + id % 2 AS hdop",
    )


def test_single_block_tracks_are_shuffled_once_and_not_materialized(spark):
    with mock.patch.object(
        smoothing, "materialize", side_effect=smoothing.materialize
    ) as materialize_spy:
        assert (
            sum_shuffle_metric(
                smoothing.smooth_tracks(create_stationary_tracks(spark), 5.0)
            )
            == 120
        )
    assert not materialize_spy.called


def test_block_size_does_not_affect_estimates_for_mixed_length_tracks(spark):
    assert_same_rows(
        *(
            smoothing.smooth_tracks(create_stationary_tracks(spark), 5.0, block_size)
            for block_size in (16, 1000)
        )
    )
