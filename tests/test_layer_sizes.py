"""Large map layers are compressed, and converting a track to a line shuffles it only once."""

import gzip
import json
from pathlib import Path

from tests.flock import write_study_tables
from tests.rows import (
    LARGE_SCALE_CONF,
    hour,
    create_tracks_df,
    run,
    session_settings,
    collect_tuples,
)
from tests.shuffles import sum_shuffle_metric
from trackframe.operators.sequences import with_position
from trackframe.operators.trajectories import chunk_tracks
from trackframe.plans.study import Study


def test_large_export_writes_same_features_as_gzip(spark, tmp_path):
    # Synthetic track data.
    fixes = [
        {"raw_id": "BIRD", "ts": hour(i), "lon": 2.36 + i / 1e5, "lat": 48.84}
        for i in range(300)
    ]
    study = Study(
        spark, write_study_tables(tmp_path / "in", fixes=fixes), tmp_path / "out"
    )
    layer_dir = Path(study.path("geojson/fixes"))
    columns = ("layer_name", "ind", "feature_no", "label", "coords")
    expected = collect_tuples(run(study, "export_map_layers"), *columns)
    uncompressed = b"".join(part.read_bytes() for part in layer_dir.glob("part-*"))
    assert len([json.loads(line) for line in uncompressed.splitlines()]) == 300

    with session_settings(spark, {"spark.trackframe.plainLayerFixes": 299}):
        assert collect_tuples(run(study, "export_map_layers"), *columns) == expected
    compressed = b"".join(part.read_bytes() for part in layer_dir.glob("part-*"))
    assert len(compressed) < len(uncompressed) / 5
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )


def test_short_tracks_are_chunked_without_extra_shuffle(spark):
    sizes = {"long": 161} | {f"short{i}": 3 for i in range(200)}
    fixes = create_tracks_df(
        spark, [(ind, i, float(i), 0.0) for ind in sizes for i in range(sizes[ind])]
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        chunks = chunk_tracks(fixes, steps=80)
        assert (
            sum_shuffle_metric(chunks) < sum_shuffle_metric(with_position(fixes)) + 50
        )
        actual = collect_tuples(chunks.selectExpr("ind", "piece_no", "size(fixes)"))
    assert actual == sorted(
        [
            ("long", 0, 81),
            ("long", 1, 81),
            *((ind, 0, 3) for ind in sizes if ind != "long"),
        ]
    )
