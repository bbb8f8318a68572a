"""Reconciliation of raw exported fixes against the register, before cleaning can hide discrepancies."""

from pyspark.sql import DataFrame

from trackframe.functions.calendar import life_year, utc_date
from trackframe.functions.expressions import aliased_exprs
from trackframe.operators.joins import balanced_join
from trackframe.operators.loading import (
    HAS_KEY,
    drop_individuals,
    short_id,
    with_register,
)
from trackframe.settings import DEFAULTS, Settings
from trackframe.sources.scratch import materialize


def audit_register(
    fixes: DataFrame, individuals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each id in either table, count its events, labels, tags, and events that conflict with its registered dates.

    An unregistered id is often a typo. Its ``likely_ind`` is the registered individual with the most events
    on the same tags.
    """
    violation_aggs = {
        "n_before_ringed": f"count_if({utc_date('ts')} < ringed)",
        "n_after_lost": "count_if(ts > tag_lost)",
        "n_before_birth": f"count_if({life_year(utc_date('ts'), settings.age_cutoff)} < birthyear)",
    }
    events = (
        fixes.filter(HAS_KEY).select("event_id", "raw_id", "ts", "tag_id").distinct()
    )
    tag_usage = materialize(
        drop_individuals(
            events.selectExpr("*", f"{short_id(settings.id_width)} AS ind"),
            settings.excluded_ids,
        )
        .transform(with_register, individuals, "birthyear", "ringed", "tag_lost")
        .groupBy("ind", "raw_id", "tag_id")
        .agg(*aliased_exprs(n_events="count(*)", **violation_aggs))
    )
    counts = tag_usage.groupBy("ind").agg(
        *aliased_exprs(
            n_events="sum(n_events)",
            n_labels="count(DISTINCT raw_id)",
            n_tags="count(DISTINCT tag_id)",
        ),
        *aliased_exprs(**{name: f"sum({name})" for name in violation_aggs}),
    )
    register = individuals.selectExpr("ind", "true AS registered")
    audit = register.join(counts, "ind", "full").fillna(False).fillna(0)
    return audit.join(_match_unregistered_ids(tag_usage, register), "ind", "left")


def _match_unregistered_ids(tag_usage: DataFrame, register: DataFrame) -> DataFrame:
    tag_counts = (
        tag_usage.filter("tag_id IS NOT NULL")
        .groupBy("ind", "tag_id")
        .agg(*aliased_exprs(n_events="sum(n_events)"))
    )
    unregistered = tag_counts.join(register, "ind", "left_anti").select("ind", "tag_id")
    registered = tag_counts.join(register, "ind", "left_semi").withColumnRenamed(
        "ind", "carrier"
    )
    return (
        balanced_join(unregistered, registered, ["tag_id"], spread_by=["ind"])
        .groupBy("ind", "carrier")
        .agg(*aliased_exprs(n_events="sum(n_events)"))
        .groupBy("ind")
        .agg(*aliased_exprs(likely_ind="min(struct(-n_events, carrier)).carrier"))
    )
