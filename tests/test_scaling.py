"""Tests for the operators that distribute hot keys and large groups across tasks."""

import random
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.rows import create_df, hour, session_settings, collect_tuples
from trackframe import tuning
from trackframe.operators import cleaning, graphs, quantiles, sequences
from trackframe.operators.joins import balanced_join
from trackframe.operators.numbering import number_rows
from trackframe.sources.files import FileSystemClient
from trackframe.sources.scratch import (
    materialize,
    materialize_in_buckets,
    get_scratch_root,
    scratch_scope,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_share(df) -> float:
    sizes = Counter(
        row.task for row in df.selectExpr("spark_partition_id() AS task", "*").collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture(scope="module")
def uneven(spark):
    """Skewed tracks: a long one with bursts and long gaps, a short one and one with a single fix."""
    rng = random.Random(4)
    hours = {
        "long": rng.sample(range(900), 400),
        "short": rng.sample(range(900), 20),
        "lone": [5],
    }
    return create_df(
        spark,
        "ind string, ts timestamp",
        [(ind, hour(hr)) for ind in hours for hr in hours[ind]],
    )


def test_sliced_track_neighbours_match_single_window(spark, as_if_huge, uneven):
    offsets = {"before": -1, "third_before": -3, "second_after": 2}
    actual = sequences.with_neighbours(uneven, ["ts"], offsets)
    lead_exprs = (
        f"lead(struct(ts), {offset}) OVER {sequences.TRACK_WINDOW} AS {name}"
        for name, offset in offsets.items()
    )
    assert collect_tuples(actual) == collect_tuples(uneven.selectExpr("*", *lead_exprs))


def test_sliced_track_positions_match_single_window(as_if_huge, uneven):
    expected = uneven.selectExpr(
        "*", f"row_number() OVER {sequences.TRACK_WINDOW} - 1L AS position"
    )
    assert_same_rows(sequences.with_position(uneven), expected)


@pytest.mark.parametrize("step_ms", [300_000, 1])
def test_long_track_is_split_across_partitions_even_for_single_burst(spark, step_ms):
    dense_df = spark.range(20_000).selectExpr(
        "'A' AS ind", f"timestamp_millis(id * {step_ms}) AS ts", "id"
    )
    with session_settings(spark, NO_COALESCE_CONF | {tuning.HOT_KEY_ROWS.key: 400}):
        actual = sequences.with_neighbours(dense_df, ["id"], {"before": -1})
        assert largest_partition_share(actual) < 0.3
        assert collect_tuples(actual.where("NOT before.id <=> id - 1"), "id") == [(0,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_huge, how):
    left = create_df(
        spark,
        "key int, id int",
        [([0, 0, 0, 1, None, i][i % 6], i) for i in range(900)],
    )
    right = create_df(
        spark, "key int, label string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    assert_same_rows(
        balanced_join(left, right, ["key"], how, spread_by=["id"]),
        left.join(right, "key", how),
    )


def test_salting_distributes_hot_key_across_partitions(spark, as_if_huge):
    left = spark.range(3000).selectExpr("id div 2900 AS key", "id")
    right = spark.range(2).toDF("key")
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            largest_partition_share(
                balanced_join(left, right, ["key"], spread_by=["id"])
            )
            < 0.3
        )


def test_quantiles_are_exact_beyond_sketch_accuracy(spark, as_if_huge):
    df = spark.range(120_007, numPartitions=5).selectExpr(
        "CASE WHEN id < 7 THEN int(log2(id + 1)) ELSE 3 + id % 2 END AS g",
        "CASE WHEN id % 1001 = 1000 THEN NULL WHEN g = 3 THEN round(sin(id) * 3) ELSE sin(id) END AS value",
    )
    actual = quantiles.aggregate_quantiles(
        df,
        ["g"],
        n="count(value)",
        middle=quantiles.median("value"),
        high=quantiles.percentile("value", 95),
    )
    assert collect_tuples(actual) == [
        (
            g,
            len(values),
            values.median(),
            np.quantile(values, 0.95, method="inverted_cdf"),
        )
        for g, values in df.dropna().toPandas().groupby("g")["value"]
    ]


def test_rows_are_numbered_across_partitions(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered = number_rows(
            spark.range(500).selectExpr("id * 37 % 500 AS key"), "key", "number"
        )
        assert collect_tuples(numbered) == [(i, i) for i in range(500)]


@pytest.mark.parametrize("edges_per_task", [10**6, 12])
def test_connected_components_of_chains_stars_and_self_loops(spark, edges_per_task):
    edges = (
        [(node + 1, node) for node in range(60)]
        + [(150, leaf) for leaf in range(100, 140)]
        + [(200, 200)]
    )
    edges += [(node, node + 1) for node in range(300, 320, 2)] * 2
    expected = {
        node: node // 100 * 100 if node < 300 else node // 2 * 2
        for edge in edges
        for node in edge
    }
    with session_settings(spark, {tuning.GRAPH_EDGES_PER_TASK.key: edges_per_task}):
        components = graphs.connected_components(
            create_df(spark, "src bigint, dst bigint", edges)
        )
    assert collect_tuples(components) == sorted(expected.items())


def test_page_rank_matches_reference_solution(spark, as_if_huge):
    rng = random.Random(5)
    pairs = [
        (rng.randrange(150), rng.choice([0, rng.randrange(190)])) for _ in range(500)
    ]
    weights = Counter(pair for pair in pairs if pair[0] != pair[1]) | Counter(
        [(195, 196), (196, 197), (197, 195)]
    )
    edges = create_df(
        spark,
        "src bigint, dst bigint, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    scores = collect_tuples(graphs.page_rank(spark.range(200).toDF("node"), edges))
    assert [score for _, score in scores] == pytest.approx(
        brute_force.page_rank(200, weights), abs=1e-10
    )


def test_cleaning_shuffles_once_stays_in_jvm_and_prunes_columns(study):
    clean_df = cleaning.clean_tracks(study.input("fixes"), study.input("individuals"))
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(
        token in plan
        for token in ("Python", "Arrow", "NestedLoop", "Cartesian", "remarks")
    )


def test_materialized_results_stay_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        scoped_files = materialize(spark.range(3)).inputFiles()
    unscoped_files = materialize(spark.range(3)).inputFiles()
    assert get_scratch_root(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in scoped_files + unscoped_files
    )
    assert all(map(FileSystemClient(spark).exists, unscoped_files)) and not any(
        map(FileSystemClient(spark).exists, scoped_files)
    )


def test_bucketed_scratch_table_joins_without_reshuffle_and_leaves_catalog_unchanged(
    spark, as_if_huge
):
    tables_before = spark.catalog.listTables()
    with scratch_scope():
        bucketed = materialize_in_buckets(
            spark.range(50).selectExpr("id % 7 AS key", "id AS `a.b`"), "key", 3
        )
        joined = bucketed.join(spark.range(2).toDF("key").repartition(3, "key"), "key")
        assert (
            joined._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        assert collect_tuples(joined) == sorted(
            (i % 7, i) for i in range(50) if i % 7 < 2
        )
        assert spark.catalog.listTables() == tables_before
    assert not any(map(FileSystemClient(spark).exists, bucketed.inputFiles()))
