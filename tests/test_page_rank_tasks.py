"""The task count of a PageRank iteration scales with graph size, not the session's shuffle partitions."""

import pytest

from tests.rows import create_df, session_settings, collect_tuples
from trackframe.operators.graphs import page_rank


def test_small_graph_runs_few_tasks_despite_many_shuffle_partitions(spark):
    edges = create_df(
        spark,
        "src bigint, dst bigint, weight bigint",
        [(node, (node + 1) % 5, 1) for node in range(5)],
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "small-graph")
    try:
        with session_settings(spark, {"spark.sql.shuffle.partitions": 100}):
            scores = collect_tuples(page_rank(spark.range(5).toDF("node"), edges))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert scores == [(node, pytest.approx(0.2, abs=1e-10)) for node in range(5)]
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("small-graph")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )
        < 100
    )
