"""Communal roosting: detect whether a young bird uses the same roosts as other individuals in the same winter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackframe.functions.expressions import (
    derive,
    comma_join,
    aliased_exprs,
    number_or_column,
)
from trackframe.operators.clustering import dbscan_by
from trackframe.operators.joins import balanced_join
from trackframe.operators.selections import select_cohorts
from trackframe.operators.spatial import join_within_radius
from trackframe.settings import DEFAULTS, Settings
from trackframe.sources.scratch import materialize

# A winter runs from the start of September to the end of March.
WINTER_FIRST_MONTH = 9
WINTER_LAST_MONTH = 3
WINTER_OF_NIGHT = f"""CASE WHEN month(night) >= {WINTER_FIRST_MONTH} THEN year(night)
                           WHEN month(night) <= {WINTER_LAST_MONTH} THEN year(night) - 1 END"""

# As in GIS tools, a roost's circular buffer is approximated by a regular polygon with a vertex due east.
BUFFER_SIDES = 64


def flag_communal(
    subjects: DataFrame,
    population: DataFrame,
    radius: float | str = DEFAULTS.communal_radius_m,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``communal``: 1 if the roost lies in the buffer of another individual's roost in ``population``, else 0.

    Only rows with matching ``by`` keys are compared, and ``radius`` may name one of those columns. Grid cells fit
    inside the buffer, so a roost that shares a cell with another individual is flagged directly, avoiding pairwise
    comparisons at dense roosts. Only the remaining roosts go through the radius join.
    """
    radius_expr = number_or_column(radius)
    cell_exprs = {
        "_col": f"floor(x / (0.7D * {radius_expr}))",
        "_row": f"floor(y / (0.7D * {radius_expr}))",
    }
    cell_occupancy = population.groupBy(*by, *aliased_exprs(**cell_exprs)).agg(
        *aliased_exprs(_first="min(ind)", _last="max(ind)")
    )
    gridded = balanced_join(
        derive(subjects, **cell_exprs),
        cell_occupancy,
        [*by, *cell_exprs],
        "left",
        spread_by=["ind", "night"],
    )
    gridded = derive(gridded, _shared="nvl(_first != ind OR _last != ind, false)")

    roost_keys = [*by, "ind", "night"]
    pairs = join_within_radius(
        population.select(*roost_keys, "x", "y"),
        gridded.filter("NOT _shared").select(*roost_keys, "x", "y"),
        radius,
        by,
    )
    half_sector = f"(pi() / {BUFFER_SIDES})"
    angle_to_normal = (
        f"pmod(atan2(b.y - a.y, b.x - a.x), 2 * {half_sector}) - {half_sector}"
    )
    pairs_in_buffer = pairs.filter(
        f"a.ind != b.ind AND dist_m * cos({angle_to_normal}) <= {radius_expr} * cos({half_sector})"
    )
    matched_roosts = pairs_in_buffer.selectExpr(
        *by, "b.ind", "b.night", "true AS _near"
    ).distinct()
    return gridded.join(matched_roosts, roost_keys, "left").selectExpr(
        *subjects.columns, "int(_shared OR _near IS NOT NULL) AS communal"
    )


def first_winter_subjects(
    roosts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the roosts of each year's cohort up to the end of its first ``winter``."""
    cohort_roosts = select_cohorts(
        roosts, [str(year) for year in settings.winters], settings.excluded_cohorts
    )
    return derive(cohort_roosts, winter="try_cast(cohort AS int)").filter(
        f"year(night) * 12L + month(night) <= (winter + 1L) * 12 + {WINTER_LAST_MONTH}"
    )


def winter_population(roosts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the reference roosts that subjects are compared with, each labelled with its ``winter``."""
    with_winter = derive(
        select_cohorts(roosts, exclude=settings.excluded_cohorts),
        winter=WINTER_OF_NIGHT,
    )
    return with_winter.filter(expr("winter").isin(list(settings.winters)))


def communal_by_season(roosts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag the first-winter roosts of all cohorts in one join, comparing each with the same winter's population."""
    subjects = first_winter_subjects(roosts, settings)
    population = winter_population(roosts, settings)
    return flag_communal(
        subjects, population, settings.communal_radius_m, by=["winter"]
    ).drop("winter")


def communal_rate(
    flagged: DataFrame, by: Sequence[str] = ("cohort", "ind")
) -> DataFrame:
    """Compute the fraction of each individual's nights that are flagged as communal."""
    agg_exprs = aliased_exprs(
        n_nights="count(*)", n_communal="sum(communal)", communal_rate="avg(communal)"
    )
    return flagged.groupBy(*by).agg(*agg_exprs)


def regular_communal_rate(
    roosts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute communal rates against only the roosts that other individuals used regularly that winter.

    Otherwise, a single night's visit by another bird would mark a bird's own territory as communal for the whole
    winter. A roost is regular if it is a DBSCAN core point among its individual's roosts for that winter.
    """
    population = winter_population(roosts, settings).select(
        "winter", "ind", "night", "x", "y"
    )
    labelled = dbscan_by(
        population,
        settings.cluster_dist_m,
        settings.cluster_min_days,
        ["ind", "winter"],
        "night",
    )
    regular_roosts = materialize(labelled.filter("core"))
    subjects = first_winter_subjects(roosts, settings)
    return communal_rate(
        flag_communal(
            subjects, regular_roosts, settings.communal_radius_m, by=["winter"]
        )
    )


def communal_radius_sweep(
    roosts: DataFrame,
    radii_m: Sequence[int] = (10, 25, 50, 100),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each individual's communal rate for every buffer radius in ``radii_m``."""
    with_radius = derive(
        roosts, radius_m=f"explode(array({comma_join(map(str, radii_m))}))"
    )
    subjects = first_winter_subjects(with_radius, settings)
    population = winter_population(with_radius, settings)
    flagged = flag_communal(subjects, population, "radius_m", by=["winter", "radius_m"])
    return communal_rate(flagged, by=["ind", "radius_m", "cohort"])


def winter_site_fidelity(
    roosts: DataFrame, radius_m: float = DEFAULTS.cluster_dist_m
) -> DataFrame:
    """For birds tracked in consecutive winters, compute the fraction of nights at their previous winter's roosts."""
    season_keys = ["ind", "winter"]
    current = (
        derive(roosts, winter=WINTER_OF_NIGHT)
        .filter("winter IS NOT NULL")
        .select(*season_keys, "night", "x", "y")
    )
    previous = derive(current, winter="winter + 1")
    pairs = join_within_radius(previous, current, radius_m, on=season_keys)
    return (
        current.groupBy(season_keys)
        .agg(*aliased_exprs(n_nights="count(*)"))
        .join(
            previous.groupBy(season_keys).agg(
                *aliased_exprs(n_nights_before="count(*)")
            ),
            season_keys,
        )
        .join(
            pairs.groupBy(season_keys).agg(
                *aliased_exprs(n_returned="count(DISTINCT b.night)")
            ),
            season_keys,
            "left",
        )
        .fillna(0, ["n_returned"])
        .transform(derive, fidelity="n_returned / n_nights")
    )
