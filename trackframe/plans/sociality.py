"""Jobs that analyse social associations between individuals."""

from pyspark.sql import DataFrame, SparkSession

from trackframe.operators import attraction, social
from trackframe.plans.tracks import clean_tracks, resample_hourly


def encounters(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Find pairs of clean fixes from different individuals within 25 m and 10 minutes of each other."""
    return social.encounters(clean_tracks(spark, input_dir, **options))


def hourly_dyads(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Find the pairs of individuals that were within 25 m at the same hour."""
    return social.hourly_dyads(resample_hourly(spark, input_dir, **options))


def dyad_association(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute each pair's association strength over the hours in which both were tracked."""
    hourly_fixes = resample_hourly(spark, input_dir, **options)
    return social.dyad_association(social.hourly_dyads(hourly_fixes), hourly_fixes)


def dyad_attraction(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Distinguish social attraction within pairs from shared use of the same locations at the same time of day."""
    return attraction.dyad_attraction(resample_hourly(spark, input_dir, **options))


def dyad_bouts(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Merge each pair's consecutive hours of contact into bouts."""
    return social.dyad_bouts(hourly_dyads(spark, input_dir, **options))


def social_groups(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Group individuals into the connected components of the graph of repeated contacts."""
    hourly_fixes = resample_hourly(spark, input_dir, **options)
    return social.find_social_groups(social.hourly_dyads(hourly_fixes), hourly_fixes)
