"""Connected components and PageRank over edge tables with ``src`` and ``dst``."""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from trackframe.functions.expressions import double, comma_join, aliased_exprs
from trackframe.kernels.graphs import label_components
from trackframe.operators.joins import balanced_join
from trackframe.sources.scratch import materialize
from trackframe.tuning import GRAPH_EDGES_PER_TASK

# Scores are materialized and checked for convergence after this many iterations.
ITERATIONS_PER_CHECKPOINT = 10

# With fewer edges than this, a task's runtime is dominated by startup and opening shuffle files.
MIN_EDGES_PER_TASK = 25_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with the smallest node ID in its ``component``.

    While the graph is too large for one task, each node is contracted into its lowest-hash neighbour. Each round
    removes a constant fraction of the nodes, even in chains and stars (Bögeholz, Brand and Todor, 2020). Once the edge
    count confirms that it fits, the remaining graph is solved in memory. ``edges`` is read more than once.
    """
    node_type = dict(edges.dtypes)["src"]
    leaders_by_depth = []
    while edges.count() > GRAPH_EDGES_PER_TASK.of(edges):
        leaders_by_depth.append(
            materialize(_select_leaders(edges, seed=len(leaders_by_depth)))
        )
        edges = materialize(_contract_edges(edges, leaders_by_depth[-1]))
    labels = edges.repartition(1).mapInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )
    if not leaders_by_depth:
        return labels
    # A leader may itself have merged into another node, so a component ID is unique only together with its depth.
    labels = labels.selectExpr(
        "node",
        f"struct({len(leaders_by_depth)} AS depth, component AS id) AS component",
    )
    for depth, leaders in reversed(list(enumerate(leaders_by_depth))):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined = balanced_join(
            leaders, leader_labels, ["leader"], "left", spread_by=["node"]
        )
        labels = materialize(
            joined.selectExpr(
                "node",
                f"nvl(component, struct({depth} AS depth, leader AS id)) AS component",
            )
        )
    min_nodes = labels.groupBy("component").agg(*aliased_exprs(smallest="min(node)"))
    return balanced_join(
        labels, min_nodes, ["component"], spread_by=["node"]
    ).selectExpr("node", "smallest AS component")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""
    hashed_endpoints = comma_join(
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS id)"
        for endpoint in ("src", "dst")
    )
    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node", f"least({hashed_endpoints}) AS choice"
    )
    return candidates.groupBy("node").agg(*aliased_exprs(leader="min(choice).id"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        joined = balanced_join(
            edges,
            leaders.withColumnRenamed("node", endpoint),
            [endpoint],
            spread_by=[other_endpoint],
        )
        edges = joined.selectExpr(f"leader AS {endpoint}", other_endpoint).distinct()
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Score each ``node`` by PageRank over directed edges with a ``weight``; the scores sum to 1.

    Scores are proportional to the expected visit counts of random walks, one starting at each node, that terminate
    with probability ``1 - damping`` per step or at a dangling node. The counts are computed by power iteration, with
    one shuffle per iteration and extrapolation at each checkpoint, until the residual bounds the total error by
    ``tolerance``.
    """
    out_weights = edges.groupBy("src").agg(*aliased_exprs(outflow="sum(weight)"))
    transitions = balanced_join(
        edges, out_weights, ["src"], spread_by=["dst"]
    ).selectExpr("src AS node", "dst", f"{double(damping)} * weight / outflow AS share")
    # A zero-weight self-loop keeps each node in the join and carries its earlier visit counts forward.
    stored_edges = materialize(
        transitions.union(nodes.selectExpr("node", "node", "0D"))
    )
    # Partition the edges once. If an executor is lost, its partitions are rebuilt from the materialized table.
    n_partitions = _choose_partition_count(stored_edges)
    cached_edges = (
        stored_edges.repartition(n_partitions, "node")
        .sortWithinPartitions("node")
        .persist()
    )
    visit_cols = [f"visits_{i}" for i in range(ITERATIONS_PER_CHECKPOINT + 1)]
    visits = nodes.selectExpr("node", f"{double(1 / (1 - damping))} AS {visit_cols[0]}")
    try:
        # Populate the cache eagerly so the iterations in the first plan do not all compute it concurrently.
        cached_edges.count()
        while True:
            for i, visit_col in enumerate(visit_cols[1:]):
                previous_cols = visit_cols[: i + 1]
                contributions = cached_edges.join(
                    visits.hint("shuffle_hash"), "node"
                ).selectExpr(
                    "dst",
                    *(f"if(node = dst, {col}, NULL) AS {col}" for col in previous_cols),
                    f"{previous_cols[-1]} * share AS walkers",
                )
                aggregates = {col: f"max({col})" for col in previous_cols} | {
                    visit_col: "1 + sum(walkers)"
                }
                visits = (
                    contributions.repartition(n_partitions, "dst")
                    .groupBy(*aliased_exprs(node="dst"))
                    .agg(*aliased_exprs(**aggregates))
                )
            visits = materialize(visits)
            total, residual = visits.selectExpr(
                f"sum({visit_cols[-1]})",
                f"sum(abs({visit_cols[-1]} - {visit_cols[-2]}))",
            ).first()
            if (
                not residual
                or 2 * residual * damping / (1 - damping) <= tolerance * total
            ):
                return visits.selectExpr(
                    "node", f"{visit_cols[-1]} / {double(total or 1)} AS score"
                )
            visits = visits.selectExpr(
                "node",
                f"{_extrapolation_expr(visits, visit_cols, residual)} AS {visit_cols[0]}",
            )
    finally:
        cached_edges.unpersist()


def _choose_partition_count(edges: DataFrame) -> int:
    """Choose a partition count from the graph size; the session default is tuned for the much larger source table."""
    n_edges = edges.count()
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        max(
            n_edges / GRAPH_EDGES_PER_TASK.of(edges),
            min(n_edges / MIN_EDGES_PER_TASK, n_cores),
            1,
        )
    )


def _extrapolation_expr(
    visits: DataFrame, visit_cols: list[str], residual: float
) -> str:
    """Build SQL for the minimum-residual combination of iterates (Eddy, 1979), or the last one if it is no worse."""
    deltas = [
        f"({current} - {previous}) / {double(residual)}"
        for previous, current in pairwise(visit_cols)
    ]
    dot_products = visits.selectExpr(
        *(f"sum({left} * {right})" for left in deltas for right in deltas)
    ).first()
    gram = np.reshape(dot_products, (len(deltas), len(deltas)))
    weights = np.linalg.solve(
        gram + 1e-14 * gram.trace() * np.eye(len(deltas)), np.ones(len(deltas))
    )

    def weighted_sum_expr(terms: list[str]) -> str:
        return " + ".join(
            f"{double(weight)} * {term}"
            for weight, term in zip(weights / weights.sum(), terms)
        )

    return (
        weighted_sum_expr(visit_cols[1:])
        if visits.selectExpr(f"sum(abs({weighted_sum_expr(deltas)})) < 1").first()[0]
        else visit_cols[-1]
    )
