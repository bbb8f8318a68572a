"""GPS position error, measured from stationary tags that keep transmitting after they fall off."""

from pyspark.sql import DataFrame

from trackframe.functions import geometry
from trackframe.functions.expressions import derive, double, aliased_exprs
from trackframe.functions.projection import project, is_valid_position
from trackframe.operators.joins import balanced_join
from trackframe.operators.loading import (
    AFTER_TAG_LOSS,
    apply_loading_rules,
    select_register_columns,
)
from trackframe.operators.quantiles import aggregate_quantiles, median, percentile
from trackframe.settings import DEFAULTS, Settings
from trackframe.sources.scratch import materialize

MIN_STATIONARY_EVENTS = 10

MAX_HDOP_CLASS = 10
UNKNOWN_HDOP_CLASS = -1


def compute_stationary_tag_errors(
    fixes: DataFrame,
    individuals: DataFrame,
    settings: Settings = DEFAULTS,
    min_events: int = MIN_STATIONARY_EVENTS,
) -> DataFrame:
    """Return the ``tag``, ``hdop_class`` and ``error_m`` of each located event sent after a tag's reported loss.

    Tags are keyed by individual and device ID; an individual's events with no device ID count as one tag. Error is
    measured from the tag's median position, and tags with fewer than ``min_events`` events are dropped. Spikes are
    kept because they are real errors, but fallback-protocol copies and duplicate events are removed.
    """
    lost_tags = select_register_columns(individuals, ["tag_lost"]).filter(
        "tag_lost IS NOT NULL"
    )
    hdop_class = f"if({geometry.is_finite('hdop')} AND hdop >= 0, least(hdop, {MAX_HDOP_CLASS}), {UNKNOWN_HDOP_CLASS})"
    events = materialize(
        balanced_join(
            apply_loading_rules(fixes.filter(is_valid_position()), settings),
            lost_tags,
            ["ind"],
            spread_by=["ts"],
        )
        .filter(AFTER_TAG_LOSS)
        .selectExpr(
            "event_id",
            "struct(ind, tag_id) AS tag",
            f"int({hdop_class}) AS hdop_class",
            "lat",
            "lon",
        )
        .distinct()
        .transform(project, settings.projection)
        .select("event_id", "tag", "hdop_class", "x", "y")
    )
    tag_positions = aggregate_quantiles(
        events, ["tag"], n="count(*)", x=median("x"), y=median("y")
    )
    reference_positions = materialize(
        tag_positions.filter(f"n >= {min_events}").selectExpr(
            "tag", "struct(x, y) AS place"
        )
    )
    joined = balanced_join(events, reference_positions, ["tag"], spread_by=["event_id"])
    return derive(joined, error_m=geometry.distance_to("place")).select(
        "tag", "hdop_class", "error_m"
    )


def gps_error_profile(
    errors: DataFrame, radius: float = DEFAULTS.communal_radius_m
) -> DataFrame:
    """Compute the exact median and 95th percentile error, and ``share_within``, for each HDOP class.

    ``share_within`` is the fraction of fixes with an error of at most ``radius``. ``errors`` is read more than once.
    """
    profile = aggregate_quantiles(
        errors,
        ["hdop_class"],
        n_events="count(*)",
        median_error_m=median("error_m"),
        p95_error_m=percentile("error_m", 95),
        share_within=f"count_if(error_m <= {double(radius)}) / count(*)",
    )
    tag_counts = errors.groupBy("hdop_class").agg(
        *aliased_exprs(n_tags="count(DISTINCT tag)")
    )
    return profile.join(tag_counts, "hdop_class").select(
        "hdop_class",
        "n_events",
        "n_tags",
        "median_error_m",
        "p95_error_m",
        "share_within",
    )
