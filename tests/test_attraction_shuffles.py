"""A pair's routines are shuffled in monthly batches, and only for months in which both individuals have data."""

from tests.rows import collect_tuples
from tests.shuffles import sum_shuffle_metric
from trackframe.operators.attraction import dyad_attraction


def test_hourly_routines_are_not_replicated_per_partner(spark, as_if_huge):
    resident_df = spark.range(24 * 90).selectExpr("'A' AS ind", "id AS hour_no")
    visitors_df = spark.range(24 * 4).selectExpr(
        "concat('B', id div 24) AS ind", "id AS hour_no"
    )
    hourly_df = resident_df.union(visitors_df).selectExpr(
        "ind",
        "timestamp_seconds(hour_no * 3600) AS hour_ts",
        "hour_ts AS fix_ts",
        "1D AS x",
        "1D AS y",
    )
    attraction_df = dyad_attraction(hourly_df)
    actual = collect_tuples(
        attraction_df, "ind_a", "ind_b", "hours_together", "expected_hours", "sd_hours"
    )
    assert actual == [("A", f"B{i}", 24, 24, 0) for i in range(4)]
    assert sum_shuffle_metric(attraction_df) < 100
