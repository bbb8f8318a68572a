"""Natal territory detection: areas where a juvenile roosted repeatedly and that few other individuals use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackframe.functions.calendar import utc_year
from trackframe.functions.expressions import derive, comma_join, aliased_exprs
from trackframe.functions.geometry import area, with_centroid
from trackframe.operators.clustering import cluster_areas, dbscan_by
from trackframe.operators.spatial import AreaIndex, has_min_dates_sql
from trackframe.settings import DEFAULTS, Settings
from trackframe.sources.scratch import materialize

RANKED_COLUMNS = ("area_rank", "c", "area_year", "npoints", "ndays", "cooccur", "hull")

# Thresholds to sweep: the minimum number of distinct dates for an individual to count as a regular user of an area.
SWEEP_MIN_DAYS = (1, 2, 3, 5, 7)


def get_first_year(nights: DataFrame) -> DataFrame:
    """Return the year of each individual's first night as ``area_year``."""
    return nights.groupBy("ind").agg(
        *aliased_exprs(area_year=utc_year("min(shifted_ts)"))
    )


def with_area_year(areas: DataFrame, nights: DataFrame) -> DataFrame:
    """Add the owner's ``area_year`` from :func:`get_first_year` to each area."""
    return areas.join(get_first_year(nights), "ind", "left")


def candidate_areas(
    nights: DataFrame, settings: Settings = DEFAULTS, dist_column: str | None = None
) -> DataFrame:
    """Cluster each juvenile's night fixes and return the hulls of its regular roost sites.

    If ``dist_column`` is given, rows are clustered separately for each of its values, using that value as the distance.
    """
    by = ["ind", dist_column] if dist_column else ["ind"]
    labelled = dbscan_by(
        nights, dist_column or settings.cluster_dist_m, settings.cluster_min_days, by
    )
    areas = cluster_areas(
        labelled, settings.cluster_min_days, settings.cluster_min_core_points, by
    )
    return with_area_year(areas, nights).select(
        *by, "c", "area_year", "npoints", "ndays", "area_m2", "hull"
    )


def with_cooccurrence(
    areas: DataFrame,
    population_fixes: DataFrame,
    min_days: int = DEFAULTS.cooccur_min_days,
    same_year: bool = DEFAULTS.cooccur_same_year,
    key: Sequence[str] = ("ind", "c"),
) -> DataFrame:
    """Add ``cooccur``: the number of individuals, owner included, inside the ``hull`` on at least ``min_days`` dates.

    With ``same_year``, only fixes from the area's ``area_year`` count. ``areas`` is read twice.
    """
    join_keys = ["area_year"] if same_year else []
    fixes = population_fixes.selectExpr(
        "ind", "ts", "x", "y", f"{utc_year('ts')} AS area_year"
    )
    hulls = areas.selectExpr(
        *(f"{name} AS _area_{name}" for name in key), *join_keys, "hull"
    )
    area_key = [f"_area_{name}" for name in key]
    regular_user_counts = (
        AreaIndex(hulls, "hull")
        .dates_present(fixes, min_days, join_keys)
        .groupBy(*area_key, "ind")
        .agg(*aliased_exprs(regular=has_min_dates_sql(min_days)))
        .filter("regular")
        .groupBy(*area_key)
        .count()
        .toDF(*key, "_regulars")
    )
    return areas.join(regular_user_counts, list(key), "left").selectExpr(
        *areas.columns, "nvl(_regulars, 0) AS cooccur"
    )


def rank_candidates(areas: DataFrame, by: Sequence[str] = ("ind",)) -> DataFrame:
    """Rank each juvenile's areas by fewest regular users, then by most nights of use.

    A hull excludes the cluster's border fixes, so the owner may have too few days inside it to count as a regular
    user. ``cooccur`` is therefore clamped to a minimum of 1.
    """
    clamped = derive(areas, cooccur="greatest(cooccur, 1)")
    ranked = derive(
        clamped,
        area_rank=f"row_number() OVER (PARTITION BY {comma_join(by)} ORDER BY cooccur, ndays DESC, c)",
    )
    return ranked.select(*by, *RANKED_COLUMNS)


def ranked_candidates(
    areas: DataFrame,
    season_fixes: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = ("ind",),
) -> DataFrame:
    """Count each candidate area's regular users in ``season_fixes``, and rank the areas."""
    areas_with_counts = with_cooccurrence(
        areas,
        season_fixes,
        settings.cooccur_min_days,
        settings.cooccur_same_year,
        key=[*by, "c"],
    )
    return rank_candidates(areas_with_counts, by)


def select_top_candidates(ranked: DataFrame, k: int = 1) -> DataFrame:
    """Return each juvenile's ``k`` top-ranked areas."""
    return ranked.filter(f"area_rank <= {k}")


def natal_territories(ranked: DataFrame) -> DataFrame:
    """Return each juvenile's top-ranked area, with its size as ``area_m2``."""
    return select_top_candidates(ranked).selectExpr(
        "* EXCEPT (area_rank, hull)", f"{area('hull')} AS area_m2", "hull"
    )


def sweep_cluster_distances(
    nights: DataFrame,
    season_fixes: DataFrame,
    distances_m: Sequence[int] = (15, 30, 60),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize each juvenile's top-ranked area for each clustering distance, evaluating all distances in one pass."""
    by = ["ind", "cluster_dist_m"]
    distances_sql = f"explode(array({comma_join(map(str, distances_m))}))"
    areas = materialize(
        candidate_areas(
            derive(nights, cluster_dist_m=distances_sql), settings, "cluster_dist_m"
        )
    )
    ranked = derive(
        ranked_candidates(areas, season_fixes, settings, by),
        found=f"count(*) OVER (PARTITION BY {comma_join(by)})",
    )
    sweep_grid = derive(nights.select("ind").distinct(), cluster_dist_m=distances_sql)
    return sweep_grid.join(
        with_centroid(select_top_candidates(ranked)), by, "left"
    ).selectExpr(
        *by, "nvl(found, 0) AS n_candidates", "ndays", "cooccur", "area_m2", "x", "y"
    )


def regular_use_sweep(
    areas: DataFrame,
    season_fixes: DataFrame,
    min_days: Sequence[int] = SWEEP_MIN_DAYS,
    same_year: bool = DEFAULTS.cooccur_same_year,
) -> DataFrame:
    """Count each candidate area's regular users, and rank the areas, for each ``min_days`` threshold.

    The spatial join runs once, and each individual's dates are counted only up to the highest threshold.
    ``areas`` is read twice.
    """
    thresholds = sorted(set(min_days))
    area_key = ["owner_ind", "c"]
    join_keys = ["area_year"] if same_year else []
    fixes = season_fixes.selectExpr(
        "ind", "ts", "x", "y", f"{utc_year('ts')} AS area_year"
    )
    regular_user_counts = (
        AreaIndex(areas.selectExpr("ind AS owner_ind", "c", *join_keys, "hull"), "hull")
        .dates_present(fixes, thresholds[-1], join_keys)
        .groupBy(*area_key, "ind")
        .agg(
            *aliased_exprs(
                n_dates=f"if(any(date IS NULL), {thresholds[-1]}, size(collect_set(date)))"
            )
        )
        .groupBy(area_key)
        .agg(
            *aliased_exprs(
                _regulars=f"map({comma_join(f'{days}, count_if(n_dates >= {days})' for days in thresholds)})"
            )
        )
        .withColumnRenamed("owner_ind", "ind")
    )
    sweep_grid = derive(
        areas.join(regular_user_counts, ["ind", "c"], "left"),
        min_days=f"explode(array({comma_join(map(str, thresholds))}))",
    )
    ranked = rank_candidates(
        derive(sweep_grid, cooccur="nvl(_regulars[min_days], 0)"),
        by=["ind", "min_days"],
    )
    return ranked.select("ind", "min_days", "area_rank", "c", "ndays", "cooccur")


def compute_territory_confidence(ranked: DataFrame, sweep: DataFrame) -> DataFrame:
    """Compute confidence metrics for each juvenile's top area from the ranked areas and :func:`regular_use_sweep`.

    ``user_margin`` is how many more regular users the runner-up has, and ``night_margin`` is how many fewer nights it
    has (negative if the bird roosted there more often). ``decided_by`` is ``users``, ``nights``, ``tie``, or ``only``
    if there is no runner-up. ``agreement`` is the fraction of sweep thresholds at which the same area ranks first.
    """
    margin_sql = (
        "max(if(area_rank = 2, {0}, NULL)) - max(if(area_rank = 1, {0}, NULL))".format
    )
    margins = ranked.groupBy("ind").agg(
        *aliased_exprs(c="min_by(c, area_rank)", n_candidates="count(*)"),
        *aliased_exprs(
            user_margin=margin_sql("cooccur"), night_margin=margin_sql("-ndays")
        ),
    )
    reason_sql = """CASE
        WHEN n_candidates = 1 THEN 'only' WHEN user_margin > 0 THEN 'users' WHEN night_margin > 0 THEN 'nights'
        ELSE 'tie'
    END"""
    agreement_rates = sweep.groupBy("ind", "c").agg(
        *aliased_exprs(agreement="count_if(area_rank = 1) / count(*)")
    )
    return derive(margins, decided_by=reason_sql).join(
        agreement_rates, ["ind", "c"], "left"
    )
