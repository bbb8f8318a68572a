"""Movement strategies: k-means clustering of individuals by range, roost fidelity and sociability."""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from trackframe.functions.expressions import derive, double, comma_join, aliased_exprs
from trackframe.sources.scratch import checkpoint, materialize

FEATURES = ("range", "shift", "social")
Z_SCORE_COLUMNS = tuple(f"z_{name}" for name in FEATURES)

# k-means only finds a local optimum, so run it with several seeds and keep the best result.
N_KMEANS_RUNS = 6
INDIVIDUALS_PER_TASK = 500_000

# A run converges only when no centre moves by more than rounding error, in standard deviations. Every iteration until
# then lowers the cost, so termination is guaranteed; the iteration limit is set only because Spark requires one.
CONVERGENCE_TOLERANCE = 1e-9
_NO_LIMIT = 2**31 - 1


class _KMeansRun(NamedTuple):
    cost: float
    centres: list[list[float]]
    iterations: int


@dataclass(frozen=True)
class Strategies:
    """Individuals with their ``strategy``, each feature's mean and standard deviation, and the ordered cluster centres.

    ``iterations`` holds the iteration count of each k-means run, and ``cost`` is the best run's sum of squared errors.
    """

    individuals: DataFrame
    scaling: dict[str, dict[str, float]]
    centres: list[list[float]]
    iterations: list[int]
    cost: float


def build_strategy_features(
    daily: DataFrame, shifts: DataFrame, mates: DataFrame
) -> DataFrame:
    """Compute the log median daily range, log median overnight roost shift and fraction of nights with roost mates.

    Individuals missing any feature are dropped.
    """
    range_feature = daily.groupBy("ind").agg(
        *aliased_exprs(range="ln(1 + median(range_m))")
    )
    shift_feature = (
        shifts.filter("gap_nights = 1")
        .groupBy("ind")
        .agg(*aliased_exprs(shift="ln(1 + median(shift_m))"))
    )
    social_feature = mates.groupBy("ind").agg(
        *aliased_exprs(social="count_if(n_mates > 0) / count(*)")
    )
    return (
        range_feature.filter("range IS NOT NULL")
        .join(shift_feature, "ind")
        .join(social_feature, "ind")
    )


def movement_strategies(features: DataFrame, k: int = 4) -> Strategies:
    """Standardise the features and fit ``k`` clusters (at most one per distinct point), numbered by ascending range."""
    materialized = materialize(features)
    moment_exprs = (
        f"struct(avg({name}) AS mean, if(min({name}) < max({name}), stddev_pop({name}), 0D) AS deviation)"
        for name in FEATURES
    )
    n_rows, *feature_stats = materialized.selectExpr("count(*)", *moment_exprs).first()
    scaling = {
        name: row.asDict() for name, row in zip(FEATURES, feature_stats, strict=True)
    }
    z_score_exprs = {
        f"z_{name}": _z_score_expr(name, **stats) for name, stats in scaling.items()
    }
    # Random initialisation depends on row order, so partition and sort deterministically.
    ordered = materialized.repartition(
        math.ceil(n_rows / INDIVIDUALS_PER_TASK) or 1, "ind"
    ).sortWithinPartitions("ind")
    points = checkpoint(
        derive(
            ordered, **z_score_exprs, features=f"array({comma_join(Z_SCORE_COLUMNS)})"
        ).drop(*FEATURES)
    )

    distinct_points = sorted(
        point
        for (point,) in points.select("features").distinct().limit(k + 1).collect()
    )
    runs = (
        [_KMeansRun(0.0, distinct_points, 0)]
        if len(distinct_points) <= k
        else _fit_kmeans_runs(points, k)
    )
    clustered = derive(points, group=_nearest_centre_expr(min(runs).centres))
    means = clustered.groupBy("group").agg(
        *aliased_exprs(
            centre=f"array({comma_join(f'avg({name})' for name in Z_SCORE_COLUMNS)})"
        )
    )
    sorted_centres = sorted((centre, group) for group, centre in means.collect())
    strategy_expr = f"int(array_position(array({comma_join([*(str(group) for _, group in sorted_centres), '-1'])}), group)) - 1"
    individuals = clustered.selectExpr(
        "ind", *Z_SCORE_COLUMNS, f"{strategy_expr} AS strategy"
    )
    centres = [centre for centre, _ in sorted_centres]
    iterations = [run.iterations for run in runs]
    return Strategies(individuals, scaling, centres, iterations, min(runs).cost)


def compute_silhouettes(individuals: DataFrame) -> DataFrame:
    """Score how well each individual fits its ``strategy``, and find the nearest other cluster, ``next_strategy``.

    The ``silhouette`` (Rousseeuw, 1987) compares the mean squared distance to the rest of the individual's cluster
    with that to the nearest other cluster. It is near 1 for a typical member, near 0 between two clusters, 0 for a
    singleton cluster, and null if there is no other cluster. Mean squared distances are derived from each cluster's
    centre and variance, which avoids a pairwise join and broadcasts only one row per cluster. ``individuals`` is read
    twice.
    """
    centre_exprs = comma_join(f"avg({name}) AS {name}" for name in Z_SCORE_COLUMNS)
    total_variance = " + ".join(f"var_pop({name})" for name in Z_SCORE_COLUMNS)
    moments_expr = (
        f"struct(strategy, count(*) AS n, {total_variance} AS scatter, {centre_exprs})"
    )
    cluster_stats = (
        individuals.groupBy("strategy")
        .agg(*aliased_exprs(moments=moments_expr))
        .agg(collect_list("moments"))
        .scalar()
    )
    mean_sq_distance = " + ".join(
        ["g.scatter", *(f"pow({name} - g.{name}, 2)" for name in Z_SCORE_COLUMNS)]
    )
    return derive(
        individuals.withColumn("groups", cluster_stats),
        __gaps=f"transform(groups, g -> struct({mean_sq_distance} AS gap, g.strategy AS strategy, g.n AS n))",
        __own="filter(__gaps, g -> g.strategy = strategy)[0]",
        __next="array_min(filter(__gaps, g -> g.strategy != strategy))",
        __within="try_divide(__own.gap * __own.n, __own.n - 1)",
        next_strategy="__next.strategy",
        silhouette="nvl2(__next, nvl(try_divide(__next.gap - __within, greatest(__next.gap, __within)), 0D), NULL)",
    ).select("ind", "strategy", "next_strategy", "silhouette")


def _z_score_expr(feature: str, mean: float | None, deviation: float) -> str:
    return f"({feature} - {double(mean)}) / {double(deviation)}" if deviation else "0D"


def _fit_kmeans_runs(points: DataFrame, k: int) -> list[_KMeansRun]:
    vectors = points.select(array_to_vector(points.features).alias("features"))

    def fit_with_seed(seed: int) -> _KMeansRun:
        model = KMeans(
            k=k, seed=seed, maxIter=_NO_LIMIT, tol=CONVERGENCE_TOLERANCE
        ).fit(vectors)
        centres = [centre.tolist() for centre in model.clusterCenters()]
        return _KMeansRun(model.summary.trainingCost, centres, model.summary.numIter)

    with ThreadPoolExecutor(N_KMEANS_RUNS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(points.sparkSession)(fit_with_seed), seed
            )
            for seed in range(N_KMEANS_RUNS)
        ]
    return [future.result() for future in futures]


def _nearest_centre_expr(centres: list[list[float]]) -> str:
    """Return SQL for the index of the centre nearest to a row's z-scores."""
    sq_distances = (
        " + ".join(
            f"pow({name} - {double(coord)}, 2)"
            for name, coord in zip(Z_SCORE_COLUMNS, centre, strict=True)
        )
        for centre in centres
    )
    candidates = comma_join(
        f"struct({sq_distance} AS gap, {index} AS index)"
        for index, sq_distance in enumerate(sq_distances)
    )
    return f"array_min(array({candidates})).index" if centres else "0"
