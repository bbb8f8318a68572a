"""Jobs that apply fix revisions and register edits to stored tables, recomputing only the affected data.

The stored tables are initialized from ``fixes`` and ``individuals``, and then change only through revisions and edits.
If either input itself changes, further runs against the same output directory are rejected.
"""

from pyspark.sql import DataFrame, SparkSession

from trackframe.operators import revisions
from trackframe.operators.cleaning import clean_tracks
from trackframe.operators.joins import balanced_join
from trackframe.operators.loading import short_id
from trackframe.operators.ranges import (
    DAY_KEYS,
    daily_range,
    get_distinct_days,
    filter_by_days,
)
from trackframe.operators.sequences import filter_by_individuals
from trackframe.plans.study import Study
from trackframe.settings import Settings
from trackframe.sources.keyed_table import NO_VERSION, KeyedTable
from trackframe.sources.schemas import (
    FIX_ARCHIVE_SCHEMA,
    REGISTER_SCHEMA,
    TRACKS_SCHEMA,
    columns,
)
from trackframe.sources.scratch import materialize, new_scratch_path
from trackframe.sources.tables import write_stage

DAILY_RANGE_SCHEMA = columns(
    "ind string, utc_date date, cohort string, age int, battery double, npoints bigint, range_m double"
)


def open_archive(study: Study) -> KeyedTable:
    """Open the study's fix archive, initializing it from ``fixes`` on first use."""
    fixes = study.input("fixes", event_id="bigint")
    archive = KeyedTable(
        study.spark,
        study.path_for_inputs("fix_archive", "fixes"),
        FIX_ARCHIVE_SCHEMA,
        ["event_id"],
    )
    if archive.version == NO_VERSION:
        archive.upsert(0, revisions.build_initial_archive(fixes))
    return archive


def open_register(study: Study) -> KeyedTable:
    """Open the study's stored register, initializing it from ``individuals`` on first use."""
    individuals = study.input("individuals")
    register = KeyedTable(
        study.spark,
        study.path_for_inputs("register", "individuals"),
        REGISTER_SCHEMA,
        ["ind"],
    )
    if register.version == NO_VERSION:
        register.upsert(0, individuals)
    return register


def apply_revisions(archive: KeyedTable, fix_revisions: DataFrame) -> None:
    """Merge revisions into the archive. The merge is order-independent and idempotent."""
    archive.upsert(
        archive.version + 1,
        revisions.get_effective_revisions(archive.read(), fix_revisions),
    )


def apply_edits(register: KeyedTable, edits: DataFrame) -> None:
    """Upsert edits into the register. The upsert is idempotent."""
    register.upsert(
        register.version + 1, revisions.get_effective_edits(register.read(), edits)
    )


def _recompute_clean_tracks(
    clean_table: KeyedTable,
    version: int,
    affected_ids: DataFrame,
    fixes: DataFrame,
    register: DataFrame,
    settings: Settings,
) -> None:
    """Recompute clean tracks for the affected individuals, and commit the differences as ``version``."""
    affected_ids = materialize(affected_ids.select("ind").distinct())
    keyed_fixes = fixes.selectExpr("*", f"{short_id(settings.id_width)} AS ind")
    affected_fixes = balanced_join(
        keyed_fixes, affected_ids, ["ind"], "left_semi", spread_by=["ts"]
    ).drop("ind")
    clean_table.replace(
        version,
        stale=filter_by_individuals(clean_table.read(), affected_ids),
        fresh=clean_tracks(affected_fixes, register, settings),
    )


def sync_from_archive(
    clean_table: KeyedTable,
    archive: KeyedTable,
    register: DataFrame,
    settings: Settings,
) -> None:
    """Sync clean tracks to the archive's version. A reassigned event affects both its old and its new individual.

    Each table reuses its upstream table's version numbers, so an interrupted run can identify unapplied changes.
    """
    fixes = revisions.get_active_events(archive.read())
    if clean_table.version == NO_VERSION:
        clean_table.upsert(archive.version, clean_tracks(fixes, register, settings))
    elif clean_table.version < archive.version:
        revised = archive.changes(after=clean_table.version).select(
            "event_id", "raw_id"
        )
        originals = (
            archive.read(clean_table.version)
            .select("event_id", "raw_id")
            .join(revised, "event_id", "left_semi")
        )
        affected_ids = revised.union(originals).selectExpr(
            f"{short_id(settings.id_width)} AS ind"
        )
        _recompute_clean_tracks(
            clean_table, archive.version, affected_ids, fixes, register, settings
        )


def sync_from_register(
    clean_table: KeyedTable, register: KeyedTable, fixes: DataFrame, settings: Settings
) -> None:
    """Sync clean tracks to the register's version, recomputing only the edited individuals."""
    if clean_table.version == NO_VERSION:
        clean_table.upsert(
            register.version, clean_tracks(fixes, register.read(), settings)
        )
    elif clean_table.version < register.version:
        _recompute_clean_tracks(
            clean_table,
            register.version,
            register.changes(after=clean_table.version),
            fixes,
            register.read(),
            settings,
        )


def sync_from_clean_tracks(
    daily: KeyedTable, clean_table: KeyedTable, settings: Settings
) -> None:
    """Sync daily ranges to the clean tracks' version, recomputing only the days with changed fixes."""
    if daily.version == NO_VERSION:
        daily.upsert(
            clean_table.version,
            daily_range(clean_table.read(), settings.range_min_points),
        )
    elif daily.version < clean_table.version:
        affected_days = materialize(
            get_distinct_days(clean_table.changes(after=daily.version))
        )
        recomputed = daily_range(
            clean_table.read(only=lambda fixes: filter_by_days(fixes, affected_days)),
            settings.range_min_points,
        )
        daily.replace(
            clean_table.version,
            stale=daily.read().join(affected_days, list(DAY_KEYS), "left_semi"),
            fresh=recomputed,
        )


def merge_fix_revisions(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Merge each batch of late, corrected and retracted events into the archive, and return its active events.

    Each batch that changes an event is committed as a version, so a rerun writes only the unapplied batches.
    """
    study = Study(spark, input_dir, **options)
    fix_revisions = study.input("fix_revisions")
    archive = open_archive(study)
    effective = revisions.get_effective_revisions_by_batch(
        archive.read(), fix_revisions
    ).hint("rebalance", "batch_no")
    pending = write_stage(effective, new_scratch_path(spark, "revisions"), ["batch_no"])
    for (batch_no,) in (
        pending.select("batch_no").distinct().orderBy("batch_no").toLocalIterator()
    ):
        archive.upsert(archive.version + 1, pending.filter(f"batch_no = {batch_no}"))
    return revisions.get_active_events(archive.read())


def merge_register_edits(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Upsert edits into the stored register, and return it with each record's change type relative to the original."""
    study = Study(spark, input_dir, **options)
    edits = study.input("register_edits")
    register = open_register(study)
    apply_edits(register, edits)
    return revisions.classify_register_changes(
        study.input("individuals"), register.read()
    )


def refresh_daily_range(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Persist clean tracks and daily ranges, apply the fix revisions, refresh both, and return the daily ranges."""
    study = Study(spark, input_dir, **options)
    fix_revisions = study.input("fix_revisions")
    register = study.input("individuals")
    archive = open_archive(study)
    clean_table = KeyedTable(
        spark,
        study.pinned_path("revised_clean_tracks", "individuals"),
        TRACKS_SCHEMA,
        ["ind", "ts"],
    )
    daily_table = KeyedTable(
        spark, study.pinned_path("revised_daily_range"), DAILY_RANGE_SCHEMA, DAY_KEYS
    )

    def sync_tables() -> None:
        sync_from_archive(clean_table, archive, register, study.settings)
        sync_from_clean_tracks(daily_table, clean_table, study.settings)

    sync_tables()
    apply_revisions(archive, fix_revisions)
    sync_tables()
    return daily_table.read()


def reclean_after_register_edits(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Propagate register edits to the stored clean tracks, and return the fixes changed by this run."""
    study = Study(spark, input_dir, **options)
    fixes = study.input("fixes")
    edits = study.input("register_edits")
    register = open_register(study)
    clean_table = KeyedTable(
        spark,
        study.pinned_path("edited_clean_tracks", "fixes"),
        TRACKS_SCHEMA,
        ["ind", "ts"],
    )
    if clean_table.version == NO_VERSION:
        clean_table.upsert(
            0, clean_tracks(fixes, study.input("individuals"), study.settings)
        )
    previous_version = clean_table.version
    apply_edits(register, edits)
    sync_from_register(clean_table, register, fixes, study.settings)
    changes = clean_table.changes(after=previous_version)
    previous_rows = clean_table.read(previous_version).join(
        changes.select("ind", "ts"), ["ind", "ts"], "left_semi"
    )
    return revisions.diff_tracks(previous_rows, changes.filter("NOT _deleted"))
