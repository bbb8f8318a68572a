"""Tag health metrics: tracking sessions, latest status and tag survival."""

from pyspark.sql import DataFrame

from trackframe.functions.calendar import DAY_US, HOUR_US, hours_between, utc_date
from trackframe.functions.expressions import derive, aliased_exprs
from trackframe.sources.scratch import materialize

SESSION_GAP_H = 24
SILENT_AFTER_H = 72

# A solar-powered tag can be inactive for a whole winter and then resume reporting.
ENDED_AFTER_DAYS = 180


def build_daily_intervals(tracks: DataFrame) -> DataFrame:
    """Aggregate fixes to one interval per individual and UTC date. Gaps within a day are too short to end a session."""
    daily_groups = tracks.groupBy("ind", *aliased_exprs(day=utc_date("ts")))
    return daily_groups.agg(
        *aliased_exprs(first_ts="min(ts)", last_ts="max(ts)", n_fixes="count(*)")
    ).drop("day")


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Sessionize each individual's intervals, merging those that overlap or are less than ``SESSION_GAP_H`` apart."""
    window_spec = "PARTITION BY ind ORDER BY first_ts, last_ts"
    prev_max_end = f"max(last_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        derive(
            intervals,
            starts=f"if({hours_between(prev_max_end, 'first_ts')} < {SESSION_GAP_H}, 0, 1)",
        )
        .transform(derive, session=f"sum(starts) OVER ({window_spec})")
        .groupBy("ind", "session")
        .agg(
            *aliased_exprs(
                first_ts="min(first_ts)", last_ts="max(last_ts)", n_fixes="sum(n_fixes)"
            )
        )
        .drop("session")
    )


def to_status_records(tracks: DataFrame) -> DataFrame:
    """Convert each fix to a status record, with separate timestamps for the fix, its position and its battery level."""
    return tracks.selectExpr(
        "ind",
        "ts AS last_ts",
        "if(lat IS NULL, NULL, ts) AS located_ts",
        "lat",
        "lon",
        "if(battery IS NULL, NULL, ts) AS battery_ts",
        "battery",
    )


def get_latest_status(status_records: DataFrame) -> DataFrame:
    """Return the latest status per individual. The result can be re-aggregated incrementally with newer records."""
    return status_records.groupBy("ind").agg(
        *aliased_exprs(
            last_ts="max(last_ts)",
            located_ts="max(located_ts)",
            lat="max_by(lat, located_ts)",
            lon="max_by(lon, located_ts)",
            battery_ts="max(battery_ts)",
            battery="max_by(battery, battery_ts)",
        )
    )


def flag_silent_tags(
    latest_status: DataFrame, hours: int = SILENT_AFTER_H
) -> DataFrame:
    """Flag tags as ``silent`` if they last reported more than ``hours`` before the latest fix of any tag.

    ``latest_status`` is read twice.
    """
    (latest_micros,) = latest_status.selectExpr(
        "nvl(max(unix_micros(last_ts)), 0)"
    ).first()
    return derive(
        latest_status,
        silent=f"unix_micros(last_ts) < {latest_micros - hours * HOUR_US}",
    )


def estimate_tag_survival(
    tracks: DataFrame, ended_after_days: int = ENDED_AFTER_DAYS
) -> DataFrame:
    """Estimate each cohort's Kaplan-Meier curve: the fraction still tracked at each week in which a track stops.

    A track has ended if it stops more than ``ended_after_days`` before the latest fix in the dataset. Otherwise it
    is right-censored, since its tag may still report again.
    """
    track_spans = materialize(
        tracks.groupBy("ind", "cohort").agg(
            *aliased_exprs(first="unix_micros(min(ts))", last="unix_micros(max(ts))")
        )
    )
    (latest_micros,) = track_spans.selectExpr("nvl(max(last), 0)").first()
    has_ended = f"last < {latest_micros - ended_after_days * DAY_US}"
    survival_sql = (
        "exp(sum(ln(1 - n_ended / n_at_risk)) OVER (PARTITION BY cohort ORDER BY week))"
    )
    return (
        track_spans.filter("cohort IS NOT NULL")
        .groupBy("cohort", *aliased_exprs(week=f"(last - first) div {7 * DAY_US}"))
        .agg(
            *aliased_exprs(
                n_ended=f"count_if({has_ended})",
                n_censored=f"count_if(NOT {has_ended})",
            )
        )
        .transform(
            derive,
            n_at_risk="sum(n_ended + n_censored) OVER (PARTITION BY cohort ORDER BY week DESC)",
        )
        .transform(derive, survival=f"if(n_ended = n_at_risk, 0D, {survival_sql})")
    )
