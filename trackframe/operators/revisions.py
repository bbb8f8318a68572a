"""Input corrections: event revisions, register edits, and the resulting track diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackframe.functions.expressions import derive, comma_join, aliased_exprs
from trackframe.sources.schemas import FIX_SCHEMA, REGISTER_SCHEMA


def get_latest_per_key(
    df: DataFrame, key: str, version_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest ``version_col`` per ``key`` and ``within`` group, deduplicating map-side first."""
    value_cols = comma_join(name for name in df.columns if name not in (key, *within))
    latest = df.groupBy(key, *within).agg(
        *aliased_exprs(_row=f"max_by(struct({value_cols}), {version_col})")
    )
    return latest.select(key, *within, "_row.*")


def build_initial_archive(fixes: DataFrame) -> DataFrame:
    """Build the initial archive with one row per event. Rows sharing an ``event_id`` are assumed to be identical."""
    return derive(
        fixes.select("event_id", *FIX_SCHEMA).distinct(),
        revision_id="bigint(NULL)",
        withdrawn="false",
    )


def get_effective_revisions(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each event's latest revision in ``batch``, if it is newer than the archived version.

    The archive keeps withdrawn events as tombstones, so that a late-arriving older revision cannot restore them.
    """
    return _filter_newer_than_archive(
        archive, get_latest_per_key(batch, "event_id", "revision_id")
    )


def get_effective_revisions_by_batch(
    archive: DataFrame, batches: DataFrame
) -> DataFrame:
    """Like :func:`get_effective_revisions`, for batches applied in ``batch_no`` order. Scans the archive only once."""
    newer = _filter_newer_than_archive(
        archive,
        get_latest_per_key(batches, "event_id", "revision_id", within=["batch_no"]),
    )
    prior_batches_window = "PARTITION BY event_id ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return _drop_stale_revisions(
        derive(newer, _known=f"max(revision_id) OVER ({prior_batches_window})")
    )


def _filter_newer_than_archive(archive: DataFrame, revisions: DataFrame) -> DataFrame:
    archived_revisions = archive.filter("revision_id IS NOT NULL").selectExpr(
        "event_id", "revision_id AS _known"
    )
    return _drop_stale_revisions(revisions.join(archived_revisions, "event_id", "left"))


def _drop_stale_revisions(revisions: DataFrame) -> DataFrame:
    return revisions.filter("_known IS NULL OR revision_id > _known").drop("_known")


def get_active_events(archive: DataFrame) -> DataFrame:
    """Return the archived events that have not been withdrawn."""
    return archive.filter("NOT withdrawn").drop("withdrawn")


def classify_register_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each entry in ``after`` with an ``outcome``: ``inserted``, ``updated`` or ``unchanged``."""
    entry_struct = f"struct({comma_join(REGISTER_SCHEMA)})"
    outcome_expr = f"CASE WHEN _old IS NULL THEN 'inserted' WHEN _old <=> {entry_struct} THEN 'unchanged' ELSE 'updated' END"
    return after.join(
        before.selectExpr("ind", f"{entry_struct} AS _old"), "ind", "left"
    ).selectExpr(*REGISTER_SCHEMA, f"{outcome_expr} AS outcome")


def get_effective_edits(register: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each individual's latest edit, if it differs from the register."""
    outcomes = classify_register_changes(
        register, get_latest_per_key(edits, "ind", "edit_id")
    )
    return outcomes.filter("outcome != 'unchanged'").drop("outcome")


def diff_tracks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the fixes ``removed``, ``added`` or ``relabelled`` between two snapshots of the cleaned tracks."""
    before = old.selectExpr("ind", "ts", "struct(cohort, age) AS old")
    after = new.selectExpr("ind", "ts", "struct(cohort, age) AS new")
    return (
        before.join(after, ["ind", "ts"], "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "ind",
            "ts",
            "CASE WHEN new IS NULL THEN 'removed' WHEN old IS NULL THEN 'added' ELSE 'relabelled' END AS outcome",
            *(
                f"{side}.{label} AS {side}_{label}"
                for label in ("cohort", "age")
                for side in ("old", "new")
            ),
        )
    )
