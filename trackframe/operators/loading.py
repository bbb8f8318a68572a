"""Load exported events into tracks: one row per individual and timestamp, with cohort and age."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from trackframe.functions.calendar import life_year, utc_date
from trackframe.functions.expressions import derive, aliased_exprs
from trackframe.functions.geometry import is_finite
from trackframe.functions.projection import Projection, project, is_valid_position
from trackframe.functions.solar import with_sun_phase
from trackframe.operators.joins import balanced_join
from trackframe.settings import DEFAULTS, Settings
from trackframe.sources.schemas import FIX_SCHEMA, REGISTER_SCHEMA
from trackframe.sources.tables import require_columns

HAS_KEY = "raw_id IS NOT NULL AND ts IS NOT NULL"
AFTER_TAG_LOSS = "coalesce(ts > tag_lost, false)"
READING_COLUMNS = ("lat", "lon", "battery")


def has_protocol(protocol: str) -> Column:
    """Check whether a fix's protocol equals ``protocol`` exactly; false if the column is null."""
    return expr("protocol").eqNullSafe(protocol)


def short_id(width: int = DEFAULTS.id_width) -> str:
    """Build SQL for the individual's ID: the prefix of ``raw_id``, before the ring number that the platform appends."""
    return f"left(raw_id, {width})"


def dedup_sort_key(prefix: str = "") -> str:
    """Build the sort key for deduplicating on ``(ind, ts)``. The smallest key is kept, and null readings sort last."""
    fields = (
        f"nvl({prefix}{name}, double('inf')) AS {name}" for name in READING_COLUMNS
    )
    return f"struct({', '.join(fields)})"


def drop_protocol(
    fixes: DataFrame, protocol: str = DEFAULTS.fallback_protocol
) -> DataFrame:
    """Remove the low-precision fixes that tags send over their fallback protocol and later resend in full."""
    return fixes.filter(~has_protocol(protocol)).drop("protocol")


def normalize_ids(fixes: DataFrame, width: int = DEFAULTS.id_width) -> DataFrame:
    """Replace ``raw_id`` with the normalized individual ID ``ind``."""
    return fixes.selectExpr(f"{short_id(width)} AS ind", "* EXCEPT (raw_id)")


def drop_individuals(
    fixes: DataFrame, ids: Sequence[str] = DEFAULTS.excluded_ids
) -> DataFrame:
    """Remove the fixes of the given individuals."""
    return fixes.filter(~expr("ind").isin(list(ids)))


def blank_invalid_readings(fixes: DataFrame) -> DataFrame:
    """Set invalid positions and non-finite battery levels to null."""
    return derive(
        fixes,
        lat=f"if({is_valid_position()}, lat, NULL)",
        lon=f"if({is_valid_position()}, lon, NULL)",
        battery=f"if({is_finite('battery')}, battery, NULL)",
    )


def apply_loading_rules(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Apply the row-level loading rules."""
    return (
        require_columns(fixes, FIX_SCHEMA, "fixes")
        .filter(HAS_KEY)
        .transform(drop_protocol, settings.fallback_protocol)
        .transform(normalize_ids, settings.id_width)
        .transform(drop_individuals, settings.excluded_ids)
        .transform(blank_invalid_readings)
    )


def one_fix_per_time(fixes: DataFrame) -> DataFrame:
    """Deduplicate on ``(ind, ts)``, keeping the first row by :func:`dedup_sort_key`.

    ``copies`` is the number of input rows per key. This is an aggregation, so duplicates are combined map-side before
    the shuffle, however many there are.
    """
    deduplicated = fixes.groupBy("ind", "ts").agg(
        *aliased_exprs(best=f"min({dedup_sort_key()})", copies="count(*)")
    )
    readings = (
        f"nullif(best.{name}, double('inf')) AS {name}" for name in READING_COLUMNS
    )
    return deduplicated.selectExpr("ind", "ts", *readings, "copies")


def select_register_columns(
    individuals: DataFrame, columns: Sequence[str] = ("cohort", "birthyear", "tag_lost")
) -> DataFrame:
    """Validate and select ``ind`` and the given register columns."""
    required_schema = {name: REGISTER_SCHEMA[name] for name in ("ind", *columns)}
    return require_columns(individuals, required_schema, "individuals").selectExpr(
        *required_schema
    )


def with_register(fixes: DataFrame, individuals: DataFrame, *columns: str) -> DataFrame:
    """Left join the given register columns onto the fixes. They are null for unregistered individuals."""
    return balanced_join(
        fixes,
        select_register_columns(individuals, columns),
        ["ind"],
        "left",
        spread_by=["ts"],
    )


def with_cohort(fixes: DataFrame, individuals: DataFrame) -> DataFrame:
    """Add each individual's ``cohort``."""
    return with_register(fixes, individuals, "cohort")


def with_age(
    fixes: DataFrame, individuals: DataFrame, cutoff: str = DEFAULTS.age_cutoff
) -> DataFrame:
    """Add ``age`` in whole years at the time of the fix; null without a birth year."""
    return derive(
        with_register(fixes, individuals, "birthyear"), age=_age(cutoff)
    ).drop("birthyear")


def drop_lost_tags(fixes: DataFrame, individuals: DataFrame) -> DataFrame:
    """Remove the fixes that a tag sent after it fell off."""
    return (
        with_register(fixes, individuals, "tag_lost")
        .filter(f"NOT {AFTER_TAG_LOSS}")
        .drop("tag_lost")
    )


def _age(cutoff: str) -> str:
    return f"{life_year(utc_date('ts'), cutoff)} - birthyear"


def apply_register(
    registered: DataFrame, age_cutoff: str = DEFAULTS.age_cutoff
) -> DataFrame:
    """Replace the joined ``birthyear`` and ``tag_lost`` with ``age`` and ``removed_by`` (``lost_tag`` or null)."""
    return registered.selectExpr(
        "* EXCEPT (birthyear, tag_lost)",
        f"{_age(age_cutoff)} AS age",
        f"if({AFTER_TAG_LOSS}, 'lost_tag', NULL) AS removed_by",
    )


def flag_lost_tags(
    fixes: DataFrame, individuals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load tracks, retaining the fixes of lost tags and the ``copies`` and ``removed_by`` audit columns."""
    deduplicated = one_fix_per_time(apply_loading_rules(fixes, settings))
    return apply_register(
        with_register(deduplicated, individuals, "cohort", "birthyear", "tag_lost"),
        settings.age_cutoff,
    )


def kept(flagged: DataFrame) -> DataFrame:
    """Return the fixes that are not flagged for removal, without the audit columns."""
    return flagged.filter("removed_by IS NULL").drop("removed_by", "copies")


def load_tracks(
    fixes: DataFrame, individuals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply all loading rules, joining the register only once."""
    return kept(flag_lost_tags(fixes, individuals, settings))


def featurize(
    tracks: DataFrame, projection: Projection = DEFAULTS.projection
) -> DataFrame:
    """Add the sun phase and projected coordinates."""
    return project(with_sun_phase(tracks), projection)
