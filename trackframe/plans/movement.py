"""Jobs that compute individual movement ranges and population-level space use."""

from pyspark.sql import DataFrame, SparkSession

from trackframe.operators import home_ranges, ranges, summaries
from trackframe.operators.territories import select_top_candidates
from trackframe.operators.territory_reports import build_territory_report
from trackframe.plans.study import Study


def daily_range(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize the daily range of each individual."""
    return Study(spark, input_dir, **options).table("daily_range")


def range_rectangles(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Return the geometry of the bounding rectangle used to compute each daily range."""
    study = Study(spark, input_dir, **options)
    return ranges.range_rectangles(
        study.table("clean_tracks"), study.settings.range_min_points
    )


def daytime_range(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute daily ranges using only daylight fixes."""
    study = Study(spark, input_dir, **options)
    return ranges.daytime_range(
        study.table("clean_tracks"), study.settings.range_min_points
    )


def range_interval_sweep(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Measure the reduction in daily range when fixes are downsampled to 1, 2, 4 and 6 hour intervals."""
    study = Study(spark, input_dir, **options)
    return ranges.range_interval_sweep(
        study.table("clean_tracks"), study.table("daily_range")
    )


def monthly_range(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Average each study bird's daily range by calendar month and age class (juvenile or adult)."""
    study = Study(spark, input_dir, **options)
    return ranges.monthly_range(study.table("daily_range"), study.settings.cohorts)


def seasonal_movement(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compare the mean daily range of juveniles and adults by month, with bootstrap confidence intervals."""
    return ranges.seasonal_profile(monthly_range(spark, input_dir, **options))


def home_range_polygons(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Build each individual's yearly home range polygon from its most central 95% of fixes."""
    study = Study(spark, input_dir, **options)
    return home_ranges.home_range_polygons(
        study.table("clean_tracks"), age_cutoff=study.settings.age_cutoff
    )


def kernel_home_range(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Estimate each individual's core area and home range from the kernel density of its hourly positions."""
    return home_ranges.kernel_home_range(
        Study(spark, input_dir, **options).table("resample_hourly")
    )


def space_use_grid(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Aggregate the population's hourly positions on a 100 m grid."""
    return summaries.build_space_use_grid(
        Study(spark, input_dir, **options).table("resample_hourly")
    )


def approx_cell_individuals(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Compute approximate distinct counts of individuals and individual-days per 1 km grid cell."""
    return summaries.approx_cell_individuals(
        Study(spark, input_dir, **options).table("clean_tracks")
    )


def individual_profiles(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Join tracking effort, range, roosting and territory metrics into one row per registered bird."""
    study = Study(spark, input_dir, **options)
    study.build(["ranked_candidates", "first_winter_roosting", "daily_range"])
    return summaries.build_individual_profiles(
        individuals=study.input("individuals"),
        tracks=study.table("clean_tracks"),
        daily=study.table("daily_range"),
        roosts=study.table("night_roosts"),
        rates=study.table("first_winter_roosting"),
        report=build_territory_report(
            select_top_candidates(study.table("ranked_candidates")), study.settings
        ),
    )
