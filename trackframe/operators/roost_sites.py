"""Population-level roost sites and the network of moves between them."""

from pyspark.sql import DataFrame

from trackframe.functions.expressions import derive, aliased_exprs
from trackframe.operators.clustering import NOISE, dbscan
from trackframe.operators.graphs import page_rank
from trackframe.operators.roosts import NIGHT_WINDOW
from trackframe.settings import DEFAULTS
from trackframe.sources.scratch import materialize


def assign_sites(
    roosts: DataFrame,
    eps: float = DEFAULTS.cluster_dist_m,
    min_samples: int = DEFAULTS.cluster_min_days,
) -> DataFrame:
    """Cluster all roosts with DBSCAN, drop noise points, and return the cluster label as ``site_no``."""
    labelled = dbscan(
        roosts.select("ind", "night", "x", "y"),
        eps,
        min_samples,
        order=["ind", "night"],
    )
    return materialize(
        labelled.filter(f"c != {NOISE}").selectExpr(
            "ind", "night", "x", "y", "c AS site_no"
        )
    )


def roost_sites(assignments: DataFrame) -> DataFrame:
    """Summarise each site: roost, individual and night counts, peak nightly occupancy, and centroid."""
    nightly = assignments.groupBy("site_no", "night").agg(
        *aliased_exprs(n="count(*)", x="sum(x)", y="sum(y)")
    )
    site_stats = nightly.groupBy("site_no").agg(
        *aliased_exprs(
            n_roosts="sum(n)",
            n_nights="count(*)",
            peak_individuals="max(n)",
            x="sum(x) / sum(n)",
            y="sum(y) / sum(n)",
        )
    )
    individual_counts = assignments.groupBy("site_no").agg(
        *aliased_exprs(n_individuals="count(DISTINCT ind)")
    )
    return site_stats.join(individual_counts, "site_no").select(
        "site_no", "n_roosts", "n_individuals", "n_nights", "peak_individuals", "x", "y"
    )


def count_site_moves(assignments: DataFrame) -> DataFrame:
    """Count moves between different sites on consecutive nights, as ``(src, dst, weight)`` edges."""
    return (
        derive(assignments, before=f"lag(struct(night, site_no)) OVER {NIGHT_WINDOW}")
        .filter("datediff(night, before.night) = 1 AND site_no != before.site_no")
        .groupBy(*aliased_exprs(src="before.site_no", dst="site_no"))
        .agg(*aliased_exprs(weight="count(*)"))
    )


def roost_site_rank(assignments: DataFrame, damping: float = 0.85) -> DataFrame:
    """Count each site's incoming and outgoing moves, and compute its PageRank in the movement network."""
    moves = materialize(count_site_moves(assignments))
    scores = page_rank(
        assignments.selectExpr("site_no AS node").distinct(), moves, damping
    )
    weighted_degrees = (
        moves.selectExpr(
            "stack(2, dst, weight, 0L, src, 0L, weight) AS (node, arriving, leaving)"
        )
        .groupBy("node")
        .agg(*aliased_exprs(arriving="sum(arriving)", leaving="sum(leaving)"))
    )
    return scores.join(weighted_degrees, "node", "left").selectExpr(
        "node AS site_no",
        "nvl(arriving, 0) AS moves_in",
        "nvl(leaving, 0) AS moves_out",
        "score",
    )
