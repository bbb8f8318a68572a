"""Jobs that backfill the live tables by replaying a study's fixes through a streaming feed in batches.

All jobs share the study's ``live`` directory. After the backfill, a :class:`~trackframe.streaming.feed.FixFeed` on
that directory continues with new files arriving in ``live/inbox``.

A rerun ingests the files added to ``fixes`` since the last run. A stream cannot retract fixes, so a rerun is rejected
if a previously ingested file was modified or deleted, or if the register or the areas have changed.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from trackframe.plans.study import Study
from trackframe.sources.files import FileEntry, FileSystemClient
from trackframe.sources.tables import InputError, read_input
from trackframe.streaming import views
from trackframe.streaming.feed import FixFeed, MaterializedView
from trackframe.streaming.replay import replay


def _run_stream(
    study: Study, view_class: type[MaterializedView] | None = None, *input_names: str
) -> DataFrame:
    """Replay the fixes and return the view's table, or the live tracks if no view is given."""
    fixes = study.input("fixes", received_at="timestamp")
    individuals = study.input("individuals")
    inputs = [study.input(name) for name in input_names]
    live_dir = study.pinned_path("live", "individuals")
    active_views = []
    if view_class:
        study.path_for_inputs(f"live/{view_class.name}", *input_names)
        active_views.append(
            view_class(study.spark, live_dir, *inputs, settings=study.settings)
        )
    feed = FixFeed(
        f"{live_dir}/inbox", live_dir, individuals, active_views, study.settings
    )
    _replay_new_files(study, fixes, feed)
    feed.update_views()
    return (active_views[0].table if active_views else feed.tracks).read()


def _replay_new_files(study: Study, fixes: DataFrame, feed: FixFeed) -> None:
    """Resume the last batch, then replay any new files. Each batch's manifest is written before its replay starts."""
    fs = FileSystemClient(study.spark)
    manifest_dir = f"{feed.folder}/deliveries"
    current_files = study.input_files("fixes")
    manifests = (
        fs.read_text(f"{manifest_dir}/{name}")
        for name in fs.names_in(manifest_dir)
        if name.endswith(".json")
    )
    batches = [
        {FileEntry(*entry) for entry in json.loads(manifest)} for manifest in manifests
    ]
    if not all(batch <= current_files for batch in batches):
        raise InputError(
            f"files of fixes have changed or gone since {feed.folder} took them in; use another folder"
        )

    def replay_batch(batch_no: int, entries: set[FileEntry]) -> None:
        file_names = sorted(entry.name for entry in entries)
        batch_fixes = (
            fixes
            if entries == current_files
            else read_input(study.spark, study.input_dir, "fixes", file_names)
        )
        replay(batch_fixes, feed, name=f"backfill-{batch_no}")

    if batches:
        replay_batch(len(batches) - 1, batches[-1])
    if new_files := current_files.difference(*batches):
        fs.write_text(
            f"{manifest_dir}/{len(batches):010d}.json", json.dumps(sorted(new_files))
        )
        replay_batch(len(batches), new_files)


def stream_load_tracks(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Ingest incoming fixes into a live track table with cohort, age, sun phase and projected coordinates."""
    return _run_stream(Study(spark, input_dir, **options))


def stream_clean_tracks(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Incrementally update the clean tracks, re-evaluating spikes as adjacent fixes arrive."""
    return _run_stream(Study(spark, input_dir, **options), views.CleanTracks)


def stream_night_roosts(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Incrementally update each night's roost estimate."""
    return _run_stream(Study(spark, input_dir, **options), views.NightRoosts)


def stream_daily_summary(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Incrementally update daily fix counts and battery levels."""
    return _run_stream(Study(spark, input_dir, **options), views.DailySummary)


def stream_tag_status(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Maintain each tag's latest position and battery level, flagging tags that have stopped reporting."""
    return _run_stream(Study(spark, input_dir, **options), views.TagStatus).drop(
        "battery_ts"
    )


def stream_tracking_sessions(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Incrementally update continuous tracking sessions, merging them when buffered fixes fill a gap."""
    return _run_stream(Study(spark, input_dir, **options), views.TrackingSessions)


def stream_area_presence(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Monitor presence in each area, and record when an individual becomes a regular user."""
    return _run_stream(Study(spark, input_dir, **options), views.AreaPresence, "areas")


def stream_encounters(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Detect close encounters, even when the two tags upload at different times."""
    return _run_stream(Study(spark, input_dir, **options), views.Encounters)
