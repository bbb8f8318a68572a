"""Filters for selecting fixes by time, cohort, age and sun phase."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackframe.functions.calendar import (
    DAY_US,
    HOUR_US,
    NIGHT_SHIFT_HOURS,
    shift_timestamp,
    utc_date,
)
from trackframe.functions.expressions import derive
from trackframe.settings import DEFAULTS


def filter_located(tracks: DataFrame) -> DataFrame:
    """Keep the fixes that have a position."""
    return tracks.filter("x IS NOT NULL")


def filter_by_season(
    tracks: DataFrame, months: Sequence[int] = DEFAULTS.season_months
) -> DataFrame:
    """Keep the fixes in the given UTC months, regardless of year."""
    return tracks.filter(expr(f"month({utc_date('ts')})").isin(list(months)))


def filter_by_sun_phase(tracks: DataFrame, phase: str = "night") -> DataFrame:
    """Keep the fixes in the given sun phase."""
    return tracks.filter(expr("sunpos") == phase)


def select_cohorts(
    df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose cohort is in ``include`` (if given) and not in ``exclude``. A null cohort matches neither."""
    cohort = expr("cohort")
    if include is not None:
        df = df.filter(cohort.isin(list(include)))
    return df.filter(cohort.isNull() | ~cohort.isin(list(exclude))) if exclude else df


def with_age_class(df: DataFrame) -> DataFrame:
    """Add ``age_class``: ``juvenile`` in the first year of life, otherwise ``adult``, including when age is null."""
    return derive(df, age_class="if(age = 0, 'juvenile', 'adult')")


def shift_nights(tracks: DataFrame, hours: int = NIGHT_SHIFT_HOURS) -> DataFrame:
    """Replace ``ts`` with ``shifted_ts``, moved back by ``hours`` so that each night falls on a single date."""
    shifted_expr = f"{shift_timestamp('ts', -hours * HOUR_US)} AS shifted_ts"
    return tracks.selectExpr(
        *(shifted_expr if name == "ts" else f"`{name}`" for name in tracks.columns)
    )


def juvenile_nights(
    season_tracks: DataFrame, cohorts: Sequence[str] = DEFAULTS.cohorts
) -> DataFrame:
    """Return the first-year night fixes of the given cohorts, with shifted timestamps."""
    return shift_nights(
        filter_by_sun_phase(
            select_cohorts(season_tracks, cohorts).filter("age = 0"), "night"
        )
    )


def slice_tracks(
    tracks: DataFrame,
    individuals: Sequence[str] | None = None,
    cohorts: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter by individual, cohort and UTC date range. Both ``start`` and ``end`` are inclusive."""
    epoch = date(1970, 1, 1)
    if individuals is not None:
        tracks = tracks.filter(expr("ind").isin(list(individuals)))
    if start is not None:
        tracks = tracks.filter(
            f"ts >= timestamp_micros({(start - epoch).days * DAY_US})"
        )
    if end is not None:
        tracks = tracks.filter(
            f"ts < timestamp_micros({((end - epoch).days + 1) * DAY_US})"
        )
    return select_cohorts(tracks, cohorts)
