"""Jobs that prepare tracks and report on their quality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trackframe.functions.solar import SUN_TIMES, with_sun_times
from trackframe.operators import (
    cleaning,
    gps_error,
    loading,
    ranges,
    resampling,
    spikes,
    summaries,
    tag_health,
)
from trackframe.operators import register_audit as auditing
from trackframe.operators import trajectories as lines
from trackframe.plans.study import Study
from trackframe.sources.scratch import materialize
from trackframe.sources.track_archive import read_archive

DEFAULT_SLICE = {
    "cohorts": ("2020",),
    "start": date(2020, 9, 1),
    "end": date(2021, 3, 31),
}


def load_tracks(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize one fix per individual and timestamp with cohort and age, excluding fallback and lost-tag fixes."""
    return Study(spark, input_dir, **options).table("load_tracks")


def featurize_tracks(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize the loaded tracks with each fix's sun phase and projected coordinates."""
    return Study(spark, input_dir, **options).table("featurize_tracks")


def clean_tracks(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize the featurized tracks with spikes removed, logging and recording the removal count per rule."""
    return Study(spark, input_dir, **options).table("clean_tracks")


def resample_hourly(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Materialize the tracks resampled hourly, using the fix nearest to each whole hour."""
    return Study(spark, input_dir, **options).table("resample_hourly")


def resample_limit_sweep(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Count the hourly positions retained per individual at resampling tolerances of 10, 20 and 30 minutes."""
    return resampling.resample_limit_sweep(clean_tracks(spark, input_dir, **options))


def sun_times(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute the four solar event times that delimit night and day for each fix's location and date."""
    study = Study(spark, input_dir, **options)
    tracks = loading.load_tracks(
        study.input("fixes"), study.input("individuals"), study.settings
    )
    return with_sun_times(tracks).select("ind", "ts", *SUN_TIMES)


def step_metrics(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute the distance, elapsed time and speed from the previous fix for each clean fix."""
    steps = spikes.with_step_metrics(clean_tracks(spark, input_dir, **options))
    return steps.select("ind", "ts", "step_km", "step_h", "speed_kmh")


def spike_runs(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """List short runs of outlier fixes that the cleaning rules miss, for review."""
    study = Study(spark, input_dir, **options)
    return spikes.spike_runs(
        study.table("clean_tracks"), study.settings.max_kmh, study.settings.max_km
    )


def approx_speed_quantiles(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute approximate speed quantiles for evaluating the maximum speed threshold."""
    return summaries.approx_speed_quantiles(clean_tracks(spark, input_dir, **options))


def cleaning_audit(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Reconcile input row counts with the rows retained and the rows removed by each cleaning rule."""
    study = Study(spark, input_dir, **options)
    return cleaning.cleaning_audit(
        study.input("fixes"), study.input("individuals"), study.settings
    )


def sms_resend_audit(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Check that the fallback fixes dropped during loading were retransmitted."""
    study = Study(spark, input_dir, **options)
    return cleaning.audit_sms_resends(
        study.input("fixes", received_at="timestamp"), study.settings
    )


def dataset_summary(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Report the size and latest date of the clean dataset."""
    return summaries.dataset_summary(clean_tracks(spark, input_dir, **options))


def daily_summary(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Count each individual's clean fixes per day, with its age and battery level."""
    return ranges.daily_summary(clean_tracks(spark, input_dir, **options))


def tracking_coverage(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Report monthly tracking coverage for each individual."""
    return summaries.tracking_coverage(clean_tracks(spark, input_dir, **options))


def tracking_sessions(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Sessionize each individual's clean fixes using a 24-hour inactivity gap."""
    return tag_health.merge_intervals(
        tag_health.build_daily_intervals(clean_tracks(spark, input_dir, **options))
    )


def register_audit(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Report unregistered or mistyped IDs, untracked birds, and fixes inconsistent with a bird's registered dates."""
    study = Study(spark, input_dir, **options)
    fixes = study.input("fixes", event_id="bigint", tag_id="bigint")
    return auditing.audit_register(fixes, study.input("individuals"), study.settings)


def gps_error_profile(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Measure GPS error by reported HDOP on stationary lost tags, to evaluate the matching radius and smoothing."""
    study = Study(spark, input_dir, **options)
    fixes = study.input("fixes", event_id="bigint", tag_id="bigint", hdop="double")
    errors = materialize(
        gps_error.compute_stationary_tag_errors(
            fixes, study.input("individuals"), study.settings
        )
    )
    return gps_error.gps_error_profile(errors, study.settings.communal_radius_m)


def tag_survival(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Estimate tag survival over time for each cohort."""
    return tag_health.estimate_tag_survival(clean_tracks(spark, input_dir, **options))


def juvenile_phase_timeline(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Count day, twilight and night fixes for each day of a bird's first year."""
    return summaries.count_juvenile_fixes_by_phase(
        clean_tracks(spark, input_dir, **options)
    )


def slice_tracks(
    spark: SparkSession,
    input_dir: str,
    individuals: Sequence[str] | None = None,
    cohorts: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    **options,
) -> DataFrame:
    """Read clean tracks from the study's monthly archive, filtered by individual, cohort or date range.

    Only the supplied filters are applied. If none are supplied, return the 2020 cohort's first winter.
    """
    study = Study(spark, input_dir, **options)
    study.build(["track_archive"])
    filters = {
        "individuals": individuals,
        "cohorts": cohorts,
        "start": start,
        "end": end,
    }
    active_filters = {
        name: value for name, value in filters.items() if value is not None
    }
    return read_archive(
        spark, study.path("track_archive"), **(active_filters or DEFAULT_SLICE)
    )


def trajectories(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Build each individual's trajectory as a line geometry."""
    return lines.trajectories(clean_tracks(spark, input_dir, **options))


def simplify_trajectories(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Simplify each trajectory, keeping only the fixes needed to stay within a 25 m tolerance."""
    return lines.simplify_trajectories(clean_tracks(spark, input_dir, **options))
