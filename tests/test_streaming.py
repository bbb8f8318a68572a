"""Tests for live table state after each micro-batch and for recovery after a failure."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows, run_sql
from tests.flock import SCHEMAS, generate_study_tables, write_study_tables
from tests.rows import create_df, hour, square, collect_tuples
from trackframe.functions.geometry import RING_TYPE
from trackframe.plans import live
from trackframe.sources.schemas import FIX_SCHEMA, REGISTER_SCHEMA, to_ddl
from trackframe.sources.tables import InputError, read_input
from trackframe.streaming import views
from trackframe.streaming.feed import FixFeed
from trackframe.streaming.replay import replay


class FailingCleanTracks(views.CleanTracks):
    """Fails the stream after a batch is committed to the live tracks but before it is applied to this view."""

    def update(self, batch):
        raise RuntimeError("stopped for the test")


def test_clean_tracks_match_reference_after_each_batch_and_restart(
    spark, flock_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "live")
    inbox.mkdir()

    def run_stream(view_class):
        view = view_class(spark, folder)
        FixFeed(
            str(inbox), folder, read_input(spark, flock_dir, "individuals"), [view]
        ).start().awaitTermination()
        return view.table.read()

    fixes = generate_study_tables()["fixes"]
    random.Random(1).shuffle(fixes)
    for start, end in ((0, -60), (-60, -12), (-12, None)):
        pq.write_table(
            pa.Table.from_pylist(fixes[start:end], pa.schema(SCHEMAS["fixes"])),
            inbox / f"from{start}.parquet",
        )
        if start == -60:
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                run_stream(FailingCleanTracks)
        assert_same_rows(
            run_stream(views.CleanTracks),
            run_sql(
                "clean_tracks",
                write_study_tables(tmp_path / "so_far", fixes=fixes[:end]),
            ),
        )


def test_replay_follows_arrival_order_and_is_idempotent(spark, flock_dir, tmp_path):
    def open_feed():
        return FixFeed(
            f"{tmp_path}/inbox",
            str(tmp_path),
            read_input(spark, flock_dir, "individuals"),
        )

    for _ in range(2):
        replay(read_input(spark, flock_dir, "fixes"), open_feed())
        assert open_feed().tracks.version == 2
    first_max_ts, last_max_ts = (
        open_feed().tracks.read(version).selectExpr("max(ts)").first()[0]
        for version in (0, 2)
    )
    assert (last_max_ts - first_max_ts).days >= 3


def states(spark, folder: Path, view_class, batches, *columns) -> list[list[tuple]]:
    """Return a view's rows after each batch of (hour, latitude, battery) fixes for one individual."""
    view = view_class(spark, str(folder))
    feed = FixFeed(
        f"{folder}/inbox",
        str(folder),
        create_df(spark, to_ddl(REGISTER_SCHEMA), [{"ind": "A", "cohort": "2021"}]),
        [view],
    )
    snapshots = []
    for batch_id, batch in enumerate(batches):
        feed.absorb(
            create_df(
                spark,
                to_ddl(FIX_SCHEMA),
                [
                    ("A", hour(hr), lat, 2.0, battery, None)
                    for hr, lat, battery in batch
                ],
            ),
            batch_id,
        )
        snapshots.append(collect_tuples(view.table.read(), *columns))
    return snapshots


def test_spike_is_removed_after_next_fix_and_restored_by_late_fix(spark, tmp_path):
    batches = [
        [*((hr, 48.0, None) for hr in range(6)), (6, 50.0, None)],
        [(8, 48.0, None)],
        [(7, 50.0, None)],
    ]
    snapshots = states(spark, tmp_path, views.CleanTracks, batches, "lat")
    assert [rows.count((50.0,)) for rows in snapshots] == [1, 0, 2]


def test_late_fix_merges_sessions_and_updated_fix_is_counted_once(spark, tmp_path):
    batches = [
        [(0, 48.0, None), (24, 48.0, None)],
        [(12, 48.0, None), (24, 47.0, None)],
    ]
    snapshots = states(
        spark, tmp_path, views.TrackingSessions, batches, "first_ts", "n_fixes"
    )
    assert snapshots == [[(hour(0), 1), (hour(24), 1)], [(hour(0), 3)]]


def test_tag_status_uses_previous_battery_when_latest_is_updated_to_null(
    spark, tmp_path
):
    batches = [[(1, 48.0, 80.0), (2, 48.0, 70.0)], [(0, 49.0, 90.0)], [(2, 47.0, None)]]
    assert states(spark, tmp_path, views.TagStatus, batches, "lat", "battery") == [
        [(48, 70)],
        [(48, 70)],
        [(47, 80)],
    ]


def test_roost_is_deleted_when_its_only_fix_is_replaced_by_twilight_fix(
    spark, tmp_path
):
    batches = [[(24 * 200, 48.0, None)], [(24 * 200, -80.0, None)]]
    assert states(spark, tmp_path, views.NightRoosts, batches, "n") == [[(1,)], []]


def test_rerun_ingests_new_files_and_fails_on_removed_files(spark, flock_dir, tmp_path):
    folder = tmp_path / "in" / "fixes.parquet"
    fixes = pq.read_table(f"{flock_dir}/fixes.parquet")
    folder.mkdir(parents=True)
    (folder.parent / "individuals.parquet").write_bytes(
        Path(flock_dir, "individuals.parquet").read_bytes()
    )
    for name, part in (("first", fixes[:300]), ("second", fixes[300:])):
        pq.write_table(part, folder / f"{name}.parquet")
        tracks = live.stream_load_tracks(
            spark, folder.parent, output_dir=tmp_path / "out"
        )
    assert_same_rows(tracks, run_sql("featurize_tracks", flock_dir))
    (folder / "first.parquet").unlink()
    with pytest.raises(InputError, match="changed or gone"):
        live.stream_load_tracks(spark, folder.parent, output_dir=tmp_path / "out")


# (individual, hours from 1 June 2021, battery), all at one location. The first batch includes fixes from February.
DELIVERIES = [
    [
        ("A", -2500, 90.0),
        ("C", -2500, 90.0),
        *(("A", hr, 80.0) for hr in (226, 227, 228, 252)),
    ],
    [("A", 264, 70.0), ("A", 265, 60.0), ("B", 264 + 1 / 6, None)],
]
EXPECTED_VIEWS = {
    views.CleanTracks: (
        ["ind", "battery"],
        [("A", 60), ("A", 70), *[("A", 80)] * 4, ("A", 90), ("B", None), ("C", 90)],
    ),
    views.NightRoosts: (
        ["night", "ind", "n"],
        [(date(2021, 2, 16), "A", 1), (date(2021, 6, 11), "A", 2)],
    ),
    views.DailySummary: (
        ["ind", "battery", "n_fixes"],
        [
            ("A", 65, 2),
            ("A", 80, 1),
            ("A", 80, 3),
            ("A", 90, 1),
            ("B", None, 1),
            ("C", 90, 1),
        ],
    ),
    views.TagStatus: (
        ["ind", "battery", "silent"],
        [("A", 60, False), ("B", None, False), ("C", 90, True)],
    ),
    views.TrackingSessions: (
        ["ind", "n_fixes"],
        [("A", 1), ("A", 3), ("A", 3), ("B", 1), ("C", 1)],
    ),
    views.AreaPresence: (
        ["n_days", "regular_since"],
        [(1, None), (1, None), (4, date(2021, 6, 11))],
    ),
    views.Encounters: (
        ["ts_a", "ts_b"],
        [(hour(-2500), hour(-2500)), (hour(264), hour(264 + 1 / 6))],
    ),
}


def stop_and_resume(spark, folder: Path, view_class) -> list[tuple]:
    """Fail the second batch just before the view commits, then retry it with the February partitions unreadable."""
    register = create_df(
        spark, to_ddl(REGISTER_SCHEMA), [{"ind": "A", "cohort": "2021"}]
    )
    areas = create_df(
        spark,
        f"area_id long, area_year int, ring {RING_TYPE}",
        [(1, 2021, square(5e5, 1e6, 2e5))],
    )
    first_batch, second_batch = (
        create_df(
            spark,
            to_ddl(FIX_SCHEMA),
            [(ind, hour(hr), 48.0, 2.0, battery, None) for ind, hr, battery in batch],
        )
        for batch in DELIVERIES
    )

    def open_feed() -> FixFeed:
        view = view_class(
            spark, str(folder), *([areas] if view_class is views.AreaPresence else [])
        )
        return FixFeed(f"{folder}/inbox", str(folder), register, [view])

    feed = open_feed()
    feed.absorb(first_batch, 0)
    february_backup = {
        path: path.read_bytes() for path in folder.rglob("_period=2021-02-01/*.parquet")
    }
    assert february_backup
    for path in february_backup:
        path.write_text("made unreadable for the test")
    with patch.object(
        feed.views[0].table, "_commit", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        feed.absorb(second_batch, 1)
    feed = open_feed()
    feed.absorb(second_batch, 1)
    for path, content in february_backup.items():
        path.write_bytes(content)
    return collect_tuples(feed.views[0].table.read(), *EXPECTED_VIEWS[view_class][0])


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(EXPECTED_VIEWS)) as pool:
        return {
            view: pool.submit(
                stop_and_resume, spark, tmp_path_factory.mktemp("live"), view
            )
            for view in EXPECTED_VIEWS
        }


@pytest.mark.parametrize("view_class", EXPECTED_VIEWS)
def test_view_recovers_from_failure_without_reading_unrelated_partitions(
    resumed, view_class
):
    assert resumed[view_class].result() == EXPECTED_VIEWS[view_class][1]


def test_late_fix_is_cleaned_without_reading_intervening_months(spark, tmp_path):
    view = views.CleanTracks(spark, str(tmp_path))
    feed = FixFeed(
        f"{tmp_path}/inbox",
        str(tmp_path),
        create_df(spark, to_ddl(REGISTER_SCHEMA), []),
        [view],
    )

    def process_batch(batch_id: int, fixes: list[tuple]) -> None:
        batch = create_df(
            spark,
            to_ddl(FIX_SCHEMA),
            [("A", hour(hr), lat, 2.0, None, None) for hr, lat in fixes],
        )
        feed.absorb(batch, batch_id)

    process_batch(
        0, [(start + hr, 48.0) for start in (100, 1600, 3100) for hr in range(8)]
    )
    for path in tmp_path.rglob("_period=2021-08-01/*.parquet"):
        path.write_text("made unreadable for the test")
    process_batch(1, [(103.2, 48.0), (103.5, 50.0), (3108, 50.0)])
    assert collect_tuples(view.table.changes(after=0), "ts", "_deleted") == [
        (hour(103.2), False),
        (hour(3108), False),
    ]
