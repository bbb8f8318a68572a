"""Encounter detection on streamed fixes minimizes shuffling."""

import math
import random
from datetime import timedelta

import pytest

from tests.rows import (
    LARGE_SCALE_CONF,
    create_df,
    hour,
    create_tracks_df,
    session_settings,
    collect_tuples,
)
from tests.shuffles import sum_shuffle_metric
from trackframe.operators.social import encounters
from trackframe.sources.keyed_table import KeyedTable
from trackframe.sources.schemas import columns
from trackframe.sources.scratch import materialize
from trackframe.streaming import replay
from trackframe.tuning import HOT_KEY_ROWS


def test_encounter_join_sides_share_one_shuffle(spark):
    fixes = spark.range(2000).selectExpr(
        "string(id % 2) AS ind",
        "timestamp_seconds(id div 2 * 3671) AS ts",
        "id * 17.3D AS x",
        "id * 11.9D AS y",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert sum_shuffle_metric(encounters(fixes)) < 1.8 * 2000
        assert encounters(fixes).count() == 1000


@pytest.mark.parametrize("hot_key_rows", [100_000, 1000])
def test_dense_fixes_across_cell_boundaries_yield_each_matching_pair_once(
    spark, hot_key_rows
):
    rng = random.Random(3)
    rows = [
        (
            f"B{bird}",
            minute / 60,
            float(rng.randrange(-30, 31, 5)),
            float(rng.randrange(-30, 31, 5)),
        )
        for bird in range(12)
        for minute in range(-45, 45, 5)
    ]
    expected = [
        (a[0], hour(a[1]), b[0], hour(b[1]))
        for a in rows
        for b in rows
        if a[0] < b[0] and (a[2] > 0 or b[2] > 0)
        if abs(hour(a[1]) - hour(b[1])) <= timedelta(minutes=10)
        and math.dist(a[2:], b[2:]) <= 25
    ]
    with session_settings(spark, LARGE_SCALE_CONF | {HOT_KEY_ROWS.key: hot_key_rows}):
        assert collect_tuples(
            encounters(create_tracks_df(spark, rows), among="x > 0").drop("dist_m")
        ) == sorted(expected)


def test_large_archive_is_batched_without_shuffle(spark, as_if_huge):
    time_exprs = (
        "timestamp_seconds(nullif(id * 7 % 900, 5)) AS ts",
        "if(id % 10 = 0, NULL, ts) AS received_at",
    )
    batches = replay.partition_into_batches(
        materialize(spark.range(900, numPartitions=1).selectExpr("id", *time_exprs))
    )
    assert sum_shuffle_metric(batches) == 0
    assert collect_tuples(batches, "id") == [(i,) for i in range(900)]
    sizes = collect_tuples(
        batches.selectExpr("spark_partition_id() AS batch").groupBy("batch").count()
    )
    assert [size for _, size in sizes] == pytest.approx([300] * 3, abs=30)


def test_snapshot_preserves_last_modified_version_of_enriched_rows(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        columns("id int, twice int"),
        ["id"],
        "id div 10",
        snapshot_every=2,
    )
    for version, ids in enumerate([(1, 2), (2, 3)]):
        updates = create_df(spark, "id int", [(i,) for i in ids])
        table.upsert(version, updates, lambda df: df.selectExpr("*", "2 * id AS twice"))
    assert collect_tuples(table.read(with_version=True)) == [
        (1, 2, 0),
        (2, 4, 1),
        (3, 6, 1),
    ]
