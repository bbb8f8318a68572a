"""Hourly dyads are computed once, with little replication of position rows."""

from tests.rows import session_settings, collect_tuples
from tests.shuffles import sum_shuffle_metric
from trackframe.operators.social import dyad_association, hourly_dyads


def test_hourly_dyads_limit_row_replication_and_are_not_recomputed(spark):
    hourly = spark.range(2000).selectExpr(
        "string(id % 2) AS ind",
        "timestamp_seconds(id div 2 * 3600) AS hour_ts",
        "hour_ts AS fix_ts",
        "id * 17.3D AS x",
        "id * 11.9D AS y",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert sum_shuffle_metric(hourly_dyads(hourly)) < 2.6 * 2000
        association = dyad_association(hourly_dyads(hourly), hourly)
        assert sum_shuffle_metric(association) < 200
    assert collect_tuples(association, "hours_together", "hours_both") == [(1000, 1000)]
