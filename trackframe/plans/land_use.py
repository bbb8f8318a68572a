"""Jobs that analyse field-mapped area polygons, habitat use and daytime stops."""

from pyspark.sql import DataFrame, SparkSession

from trackframe.operators import areas, habitats, stops
from trackframe.plans.study import Study
from trackframe.sources.scratch import materialize


def points_in_areas(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Spatially join clean fixes to the areas that contain them."""
    study = Study(spark, input_dir, **options)
    return areas.points_in_areas(study.table("clean_tracks"), study.input("areas"))


def area_cooccurrence(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Save the areas with their number of regular users, and return those counts."""
    study = Study(spark, input_dir, **options)
    areas_with_counts = areas.area_cooccurrence(
        study.table("clean_tracks"),
        study.input("areas"),
        study.settings.cooccur_min_days,
    )
    return study.save("area_cooccurrence", areas_with_counts).select(
        "area_id", "area_year", "cooccur_year", "cooccur_all"
    )


def area_centroids(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute the size and centroid of each area."""
    study = Study(spark, input_dir, **options)
    return areas.area_centroids(study.input("areas"), study.settings.projection)


def area_nearest_site(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Find the capture site nearest to each area."""
    study = Study(spark, input_dir, **options)
    return areas.area_nearest_site(
        study.input("areas"), study.input("capture_sites"), study.settings.projection
    )


def area_visits(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Sessionize the fixes inside areas into visits with arrival and departure times."""
    study = Study(spark, input_dir, **options)
    return areas.area_visits(study.table("clean_tracks"), study.input("areas"))


def habitat_use(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compare juvenile and adult habitat use by sun phase (day, twilight and night)."""
    study = Study(spark, input_dir, **options)
    return areas.habitat_use(study.table("clean_tracks"), study.input("areas"))


def habitat_selection(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Estimate which habitats each bird prefers or avoids, relative to availability in its home range."""
    study = Study(spark, input_dir, **options)
    return habitats.habitat_selection(
        study.table("clean_tracks"), study.input("areas"), study.settings.age_cutoff
    )


def habitat_preference(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Estimate population-level habitat preference or avoidance, with its uncertainty."""
    study = Study(spark, input_dir, **options)
    tables = study.table("clean_tracks"), study.input("areas")
    return habitats.habitat_preference(
        habitats.use_and_availability(*tables, study.settings.age_cutoff)
    )


def _get_clustered_stops(study: Study) -> DataFrame:
    detected_stops = stops.detect_daytime_stops(study.table("clean_tracks"))
    return stops.with_stop_sites(
        detected_stops, study.settings.cluster_dist_m, study.settings.cluster_min_days
    )


def daytime_stops(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Detect the location and duration of each bird's daytime stops, and cluster recurring stops into sites."""
    return _get_clustered_stops(Study(spark, input_dir, **options))


def stop_sites(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Summarize recurring feeding and resting sites, and classify them as private or communal."""
    study = Study(spark, input_dir, **options)
    return stops.summarize_stop_sites(
        _get_clustered_stops(study), study.settings.projection
    )


def stop_revisits(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute revisit frequency and interval for each bird and stop site."""
    return stops.summarize_stop_revisits(
        _get_clustered_stops(Study(spark, input_dir, **options))
    )


def stop_site_habitats(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Match stop sites to habitats, and identify the sites outside all mapped areas."""
    study = Study(spark, input_dir, **options)
    return stops.summarize_stop_site_habitats(
        materialize(_get_clustered_stops(study)), study.input("areas")
    )
