"""Solar event times and sun phase for each GPS fix, using the low-precision sunrise equation."""

import math

from pyspark.sql import DataFrame

from trackframe.functions.expressions import derive, double, with_pushdown_barrier

# Altitudes of the sun's centre in degrees. Night ends at nautical twilight, because astronomical night does not
# occur in a mid-latitude summer; day begins once the entire solar disc is above the horizon.
NIGHT_ALTITUDE = -12.0
DAY_ALTITUDE = -0.3

# The J2000 epoch (2000-01-01 12:00 UTC) in Unix seconds, used as the origin of the day count below.
J2000_S = 946_728_000

SUN_TIMES = ("dawn_s", "sunrise_end_s", "sunset_start_s", "dusk_s")


def _seconds_from_noon(altitude: float) -> str:
    """Return the seconds from solar noon until the sun crosses ``altitude``, or null on days without a crossing."""
    cos_hour_angle = f"try_divide({double(math.sin(math.radians(altitude)))} - __sin_product, __cos_product)"
    return f"nanvl(acos({cos_hour_angle}), NULL) * 43200 / pi()"


def with_sun_times(fixes: DataFrame) -> DataFrame:
    """Add nautical dawn, sunrise end, sunset start and nautical dusk times in Unix seconds.

    Times are computed for the solar day nearest to ``ts`` at ``lat``, ``lon``.
    """
    return derive(
        fixes,
        __day=f"(unix_micros(ts) / 1e6 - {J2000_S}) / 86400",
        __mean_noon="0.0009D - lon / 360 + floor(__day - 0.0009D + lon / 360 + 0.5D)",
        __anomaly="radians(357.5291D + 0.98560028D * __mean_noon)",
        __centre="1.9148D * sin(__anomaly) + 0.02D * sin(2 * __anomaly) + 0.0003D * sin(3 * __anomaly)",
        __ecliptic_lon="__anomaly + radians(__centre + 282.9372D)",
        __sin_declination="sin(radians(23.4397D)) * sin(__ecliptic_lon)",
        __noon=f"(__mean_noon + 0.0053D * sin(__anomaly) - 0.0069D * sin(2 * __ecliptic_lon)) * 86400 + {J2000_S}",
        __sin_product="sin(radians(lat)) * __sin_declination",
        __cos_product="cos(radians(lat)) * sqrt(1 - __sin_declination * __sin_declination)",
        __to_dusk=_seconds_from_noon(NIGHT_ALTITUDE),
        __to_sunset=_seconds_from_noon(DAY_ALTITUDE),
        dawn_s="__noon - __to_dusk",
        sunrise_end_s="__noon - __to_sunset",
        sunset_start_s="__noon + __to_sunset",
        dusk_s="__noon + __to_dusk",
    )


def with_sun_phase(fixes: DataFrame) -> DataFrame:
    """Add ``sunpos``: ``day``, ``night`` or ``twilight`` (also the fallback for missing positions or midnight sun)."""
    labelled_df = derive(
        with_sun_times(fixes),
        __now="unix_micros(ts) / 1e6",
        sunpos="""CASE WHEN __now < dawn_s OR __now > dusk_s THEN 'night'
                       WHEN __now > sunrise_end_s AND __now < sunset_start_s THEN 'day'
                       ELSE 'twilight' END""",
    )
    return with_pushdown_barrier(labelled_df.drop(*SUN_TIMES), "sunpos")
