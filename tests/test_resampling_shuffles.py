"""Resampling shuffles a normal-sized track only once."""

from tests.comparison import assert_same_rows
from tests.rows import LARGE_SCALE_CONF, create_tracks_df, session_settings
from tests.shuffles import sum_shuffle_metric
from trackframe.operators.resampling import resample_hourly


def test_resampling_shuffles_once_and_matches_large_scale_result(spark):
    rows = [
        (ind, hr, float(hr), 0.0)
        for ind, n_fixes in (("long", 160), ("short", 40))
        for hr in range(n_fixes)
    ]
    fixes = create_tracks_df(spark, rows).selectExpr("* EXCEPT (lat)", "x AS lat")
    expected = resample_hourly(fixes).toArrow()
    assert expected.num_rows == len(rows)
    assert sum_shuffle_metric(resample_hourly(fixes)) < 1.2 * len(rows)
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(resample_hourly(fixes), expected)
