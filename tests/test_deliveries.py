"""Resolving revision batches together produces the same archive versions as merging them sequentially."""

from unittest import mock

import pytest

from tests.rows import create_df, hour, collect_tuples
from trackframe.operators.revisions import get_active_events
from trackframe.plans.maintenance import merge_fix_revisions, open_archive
from trackframe.plans.study import Study
from trackframe.sources.keyed_table import KeyedTable
from trackframe.sources.schemas import FIX_SCHEMA, to_ddl

# (batch_no, revision_id, event_id, withdrawn). The third batch contains only stale revisions.
REVISIONS = [
    (1, 5, 1, False),
    (1, 5, 1, False),
    (1, 2, 1, True),
    (1, 3, 2, True),
    (2, 4, 1, True),
    (2, 6, 3, False),
    (3, 1, 2, False),
    (10, 7, 2, False),
    (10, 8, 3, True),
]

# Expected active events in each archive version, as (event_id, latest revision_id).
VERSIONS = [[(1, None), (2, None)], [(1, 5)], [(1, 5), (3, 6)], [(1, 5), (2, 7)]]


def test_interrupted_merge_resumes_and_rerun_is_idempotent(spark, tmp_path):
    def interrupt_at_version_3(table: KeyedTable, version: int, df) -> None:
        if version == 3:
            raise InterruptedError
        original_upsert(table, version, df)

    original_upsert = KeyedTable.upsert
    output_dir = tmp_path / "study"
    columns = ("batch_no", "revision_id", "event_id", "withdrawn")
    fixes_df = create_df(
        spark,
        f"event_id long, {to_ddl(FIX_SCHEMA)}",
        [dict(event_id=n, ts=hour(n)) for n in (1, 2)],
    )
    fixes_df.write.parquet(f"{tmp_path}/fixes.parquet")
    schema = f"batch_no int, revision_id long, event_id long, withdrawn boolean, {to_ddl(FIX_SCHEMA)}"
    revisions_df = create_df(
        spark, schema, [dict(zip(columns, row)) for row in REVISIONS]
    )
    revisions_df.write.parquet(f"{tmp_path}/fix_revisions.parquet")

    with mock.patch.object(KeyedTable, "upsert", interrupt_at_version_3), pytest.raises(
        InterruptedError
    ):
        merge_fix_revisions(spark, tmp_path, output_dir=output_dir)
    for _ in range(2):
        merge_fix_revisions(spark, tmp_path, output_dir=output_dir)
    archive = open_archive(Study(spark, tmp_path, output_dir))
    snapshots = (
        get_active_events(archive.read(version))
        for version in range(archive.version + 1)
    )
    assert [
        collect_tuples(snapshot_df, "event_id", "revision_id")
        for snapshot_df in snapshots
    ] == VERSIONS
