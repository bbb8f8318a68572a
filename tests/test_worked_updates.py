"""Test that corrections propagate to stored tables, using a small study with hand-computed results."""

import pytest

from tests.rows import day, create_df, hour, collect_tuples
from trackframe.plans import maintenance
from trackframe.sources.schemas import INPUT_SCHEMAS, to_ddl


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory) -> str:
    """Write the input tables. A001's second fix is 550 km north of the rest and is a spike only if a fix follows it."""

    def make_event(
        event_id: int, ind: str, hour_offset: int, lat: float = 48.8
    ) -> dict:
        return {
            "event_id": event_id,
            "raw_id": ind,
            "ts": hour(hour_offset),
            "lat": lat,
            "lon": 2.3,
            "battery": 10 * event_id,
        }

    tables = {
        "fixes": [
            make_event(1, "A001", 22),
            make_event(2, "A001", 23, 53.8),
            make_event(3, "A001", 24),
            make_event(4, "A001", 50),
            make_event(5, "B001", 10),
            make_event(6, "C001", 10),
        ],
        "individuals": [
            {"ind": ind, "cohort": "2020"} for ind in ("A001", "B001", "C001")
        ],
        "fix_revisions": [
            {"revision_id": 1, "batch_no": 1, "withdrawn": True, "event_id": 3},
            {"revision_id": 2, "batch_no": 1, "withdrawn": False}
            | make_event(4, "B001", 50),
        ],
        "register_edits": [
            {"edit_id": 1, "ind": "A001", "cohort": "2020", "tag_lost": hour(23.5)},
            {"edit_id": 2, "ind": "B001", "cohort": "RURAL"},
            {"edit_id": 3, "ind": "C001", "cohort": "2020", "ringed": day(-9)},
        ],
    }
    data_dir = tmp_path_factory.mktemp("corrected")
    for name, rows in tables.items():
        schema = INPUT_SCHEMAS[name] | (
            {"event_id": "bigint"} if name == "fixes" else {}
        )
        create_df(spark, to_ddl(schema), rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_revisions_remove_empty_days_reassign_fix_and_restore_former_spike(
    spark, input_dir
):
    assert collect_tuples(
        maintenance.refresh_daily_range(spark, input_dir),
        "ind",
        "utc_date",
        "npoints",
        "battery",
    ) == [
        ("A001", day(0), 2, 15),
        ("B001", day(0), 1, 50),
        ("B001", day(2), 1, 40),
        ("C001", day(0), 1, 60),
    ]


def test_tag_loss_truncates_track_at_former_spike_and_ringing_date_edit_is_no_op(
    spark, input_dir
):
    changes = maintenance.reclean_after_register_edits(spark, input_dir)
    assert collect_tuples(
        changes, "ind", "ts", "outcome", "old_cohort", "new_cohort"
    ) == [
        ("A001", hour(23), "added", None, "2020"),
        ("A001", hour(24), "removed", "2020", None),
        ("A001", hour(50), "removed", "2020", None),
        ("B001", hour(10), "relabelled", "2020", "RURAL"),
    ]
