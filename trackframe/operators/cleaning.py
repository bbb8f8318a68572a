"""Build the clean track table and audit the rows removed from it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from trackframe.functions.calendar import hours_between
from trackframe.functions.expressions import aliased_exprs
from trackframe.functions.projection import project
from trackframe.functions.solar import with_sun_phase
from trackframe.operators.loading import (
    HAS_KEY,
    apply_loading_rules,
    apply_register,
    kept,
    normalize_ids,
    one_fix_per_time,
    select_register_columns,
    has_protocol,
    short_id,
)
from trackframe.operators.quantiles import aggregate_quantiles, median
from trackframe.operators.sequences import SplitTracks
from trackframe.operators.spikes import flag_spikes
from trackframe.settings import DEFAULTS, Settings
from trackframe.sources.schemas import TRACKS_SCHEMA
from trackframe.sources.scratch import materialize

# Cleaning rules in order of application. A removed row is attributed to the first rule that rejects it.
RULES = (
    "missing_key",
    "sms",
    "excluded_id",
    "lost_tag",
    "repeated_key",
    "speed",
    "distance",
)


def flag_invalid_fixes(
    fixes: DataFrame, individuals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return featurized fixes with ``copies`` and the rejection reason ``removed_by`` (null for a valid fix)."""
    tracks = (
        SplitTracks.of(apply_loading_rules(fixes, settings))
        .transform(one_fix_per_time)
        .left_join(select_register_columns(individuals))
        .transform(apply_register, settings.age_cutoff)
        .transform(project, settings.projection)
    )
    flagged = flag_spikes(tracks, settings.max_kmh, settings.max_km)
    return with_sun_phase(flagged).selectExpr(*TRACKS_SCHEMA, "copies", "removed_by")


def clean_tracks(
    fixes: DataFrame, individuals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load and featurize fixes and remove spikes to produce the base table for all analyses."""
    return kept(flag_invalid_fixes(fixes, individuals, settings))


def cleaning_audit(
    fixes: DataFrame, individuals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the input, removed and output rows for each of the ``RULES``."""
    rejection_reason = (
        when(~expr(HAS_KEY), "missing_key")
        .when(has_protocol(settings.fallback_protocol), "sms")
        .when(
            expr(short_id(settings.id_width)).isin(list(settings.excluded_ids)),
            "excluded_id",
        )
    )
    rejected = fixes.select(rejection_reason.alias("rule"), expr("1L AS n")).filter(
        "rule IS NOT NULL"
    )
    loaded = flag_invalid_fixes(fixes, individuals, settings).selectExpr(
        "stack(2, removed_by, 1L, if(removed_by = 'lost_tag', 'lost_tag', 'repeated_key'), copies - 1) AS (rule, n)"
    )
    totals = rejected.unionByName(loaded).selectExpr(
        "nvl(sum(n), 0) AS n_rows",
        *(f"nvl(sum(n) FILTER (WHERE rule = '{rule}'), 0) AS {rule}" for rule in RULES),
    )
    stack_args = ", ".join(
        f"{index + 1}, '{rule}', {' - '.join(['n_rows', *RULES[:index]])}, {rule}"
        for index, rule in enumerate(RULES)
    )
    audit = totals.selectExpr(
        f"stack({len(RULES)}, {stack_args}) AS (step_no, rule_name, rows_in, rows_removed)"
    )
    return audit.selectExpr("*", "rows_in - rows_removed AS rows_out")


def audit_sms_resends(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count resent and lost fallback fixes per individual, and compute the median resend delay."""
    fallback_fixes = (
        normalize_ids(fixes.filter(HAS_KEY), settings.id_width)
        .withColumn("is_sms", has_protocol(settings.fallback_protocol))
        .groupBy("ind", "ts")
        .agg(
            *aliased_exprs(
                has_sms="bool_or(is_sms)",
                resent="bool_or(NOT is_sms)",
                delay_h=hours_between(
                    "min(if(is_sms, received_at, NULL))",
                    "min(if(is_sms, NULL, received_at))",
                ),
            )
        )
        .filter("has_sms")
    )
    count_exprs = {
        "n_sms": "count(*)",
        "n_resent": "count_if(resent)",
        "n_lost": "count_if(NOT resent)",
    }
    return aggregate_quantiles(
        materialize(fallback_fixes),
        ["ind"],
        **count_exprs,
        median_delay_h=median("delay_h"),
    )
