"""Jobs that analyse roost locations and communal roosting."""

from pyspark.sql import DataFrame, SparkSession

from trackframe.operators import communal, night_activity, roosts
from trackframe.operators import roost_sites as sites
from trackframe.plans.study import Study


def night_roosts(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize the roost location for each individual and night."""
    return Study(spark, input_dir, **options).table("night_roosts")


def communal_roost_nights(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize juveniles' first-winter roosts, flagging locations that another individual used that winter."""
    return Study(spark, input_dir, **options).table("communal_roost_nights")


def first_winter_roosting(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize each juvenile's communal roosting rate, along with the upstream roost and flag tables."""
    return Study(spark, input_dir, **options).table("first_winter_roosting")


def communal_radius_sweep(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute each juvenile's communal roosting rate for radii of 10, 25, 50 and 100 m."""
    study = Study(spark, input_dir, **options)
    return communal.communal_radius_sweep(
        study.table("night_roosts"), settings=study.settings
    )


def regular_communal_rate(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute each juvenile's communal roosting rate, ignoring locations that others visited only once or twice."""
    study = Study(spark, input_dir, **options)
    return communal.regular_communal_rate(study.table("night_roosts"), study.settings)


def same_night_roost_mates(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Count the individuals roosting within the communal radius of each roost on the same night."""
    study = Study(spark, input_dir, **options)
    return roosts.same_night_roost_mates(
        study.table("night_roosts"), study.settings.communal_radius_m
    )


def roost_shifts(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute the distance between consecutive roosts and the length of each stay."""
    study = Study(spark, input_dir, **options)
    return roosts.roost_shifts(
        study.table("night_roosts"), study.settings.cluster_dist_m
    )


def roost_commutes(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Measure how far birds travel from their roosts during the day."""
    study = Study(spark, input_dir, **options)
    return roosts.roost_commutes(
        study.table("night_roosts"), study.table("clean_tracks")
    )


def roost_times(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Estimate roost arrival and departure times relative to sunset and sunrise."""
    study = Study(spark, input_dir, **options)
    return night_activity.estimate_roost_times(
        study.table("night_roosts"), study.table("clean_tracks")
    )


def night_movements(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Detect nights on which a bird changed roosts after dark, making a single roost estimate unreliable."""
    study = Study(spark, input_dir, **options)
    return night_activity.detect_night_movements(
        study.table("night_roosts"), study.table("clean_tracks")
    )


def winter_site_fidelity(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Measure birds' reuse of their roosts from the previous winter."""
    study = Study(spark, input_dir, **options)
    return communal.winter_site_fidelity(
        study.table("night_roosts"), study.settings.cluster_dist_m
    )


def _get_roosts_with_sites(study: Study) -> DataFrame:
    return sites.assign_sites(
        study.table("night_roosts"),
        study.settings.cluster_dist_m,
        study.settings.cluster_min_days,
    )


def roost_sites(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """List the population's roost sites with usage statistics."""
    return sites.roost_sites(_get_roosts_with_sites(Study(spark, input_dir, **options)))


def roost_site_rank(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Rank roost sites by their centrality in the graph of site-to-site transitions."""
    return sites.roost_site_rank(
        _get_roosts_with_sites(Study(spark, input_dir, **options))
    )
