"""Tests for building, resuming and rerunning a study through the Python API and the CLI."""

import json
from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from tests.comparison import assert_same_rows, run_sql
from tests.flock import SCHEMAS, generate_study_tables, write_study_tables
from tests.rows import run, run_jobs_concurrently, collect_tuples
from trackframe import cli
from trackframe.plans import builds, maps, natal, tracks
from trackframe.plans.outputs import RESULT_NAMES
from trackframe.plans.study import BUILD_METADATA_FILE, Study
from trackframe.settings import DEFAULTS, Settings, SettingsError
from trackframe.sources.tables import InputError


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_build_resumes_skips_up_to_date_outputs_and_rebuilds_on_settings_change(
    spark, flock_dir, tmp_path
):
    initial_build = builds.build_study(
        spark,
        flock_dir,
        tmp_path,
        targets=["daily_range", "territorial_season", "night_roosts"],
    )
    assert sorted(initial_build.written) == [
        "clean_tracks",
        "daily_range",
        "night_roosts",
        "territorial_season",
    ]
    (tmp_path / "territorial_season" / BUILD_METADATA_FILE).unlink()
    next((tmp_path / "night_roosts").glob("part-*")).unlink()
    clean_tracks_mtimes = get_file_mtimes(tmp_path / "clean_tracks")

    resumed = builds.resume_study_build(spark, flock_dir, tmp_path)
    assert collect_tuples(resumed.filter("reused"), "output_name") == [
        ("clean_tracks",),
        ("daily_range",),
    ]
    assert_same_rows(resumed.drop("reused"), run_sql("build_study_outputs", flock_dir))

    output_mtimes = get_file_mtimes(tmp_path)
    assert (
        builds.build_study(spark, flock_dir, tmp_path, targets=RESULT_NAMES).written
        == []
    )
    assert get_file_mtimes(tmp_path) == output_mtimes

    rerun = builds.rerun_changed_settings(spark, flock_dir, output_dir=tmp_path)
    expected_rebuilt = [
        "juvenile_nights",
        "natal_territories",
        "ranked_candidates",
        "resample_hourly",
        "territorial_season",
    ]
    assert collect_tuples(rerun.filter("rebuilt"), "output_name") == [
        (name,) for name in expected_rebuilt
    ]
    assert get_file_mtimes(tmp_path / "clean_tracks") == clean_tracks_mtimes
    # The test data is from November, so the shorter season also checks that empty outputs keep their schema.
    full_rebuild = builds.build_study_outputs(
        spark, flock_dir, settings=replace(DEFAULTS, **builds.STRICTER_SETTINGS)
    )
    assert_same_rows(rerun.drop("rebuilt"), full_rebuild)
    assert "geometry" in spark.read.parquet(f"{tmp_path}/natal_territories").columns


def test_input_changes_are_detected(spark, tmp_path):
    for n_fixes in (1, 2):
        write_study_tables(
            tmp_path / "in", fixes=generate_study_tables()["fixes"][:n_fixes]
        )
        assert (
            Study(spark, tmp_path / "in", tmp_path / "out").table("load_tracks").count()
            == n_fixes
        )


def test_clean_tracks_metadata_records_removed_row_counts_and_crs(study):
    audit = {
        row["rule_name"]: row["rows_removed"]
        for row in run_sql("cleaning_audit", study.input_dir).to_pylist()
    }
    study.build(["clean_tracks"])
    assert study.record("clean_tracks")["removed"] == {
        rule: audit[rule] for rule in ("lost_tag", "speed", "distance")
    }
    assert study.spark.read.parquet(study.path("clean_tracks")).schema[
        "x"
    ].metadata == {"crs": "EPSG:27571"}


def test_invalid_inputs_and_targets_are_rejected_before_writing(spark, tmp_path):
    input_dir = Path(write_study_tables(tmp_path / "in"))
    with pytest.raises(ValueError, match="unknown outputs"):
        builds.build_study(
            spark, input_dir, tmp_path / "out", targets=["daily_range", "weekly_range"]
        )
    (input_dir / "individuals.parquet").write_bytes(
        (input_dir / "areas.parquet").read_bytes()
    )
    with pytest.raises(InputError, match="individuals: ind is missing"):
        builds.build_study(spark, input_dir, tmp_path / "out")
    with pytest.raises(InputError, match="fixes: there is no"):
        builds.build_study(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_invalid_register_is_rejected_before_csv_fixes_are_written(spark, tmp_path):
    (tmp_path / "fixes.csv").write_text("timestamp\n2021-01-01 00:00:00\n")
    spark.range(1).write.parquet(f"{tmp_path}/individuals.parquet")
    with pytest.raises(InputError, match="individuals: ind is missing"):
        builds.build_study(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_session_can_train_ml_models_after_build(study):
    df = study.spark.range(4).selectExpr(
        "double(id % 2) AS label", "array(double(id)) AS values"
    )
    df = df.withColumn("features", array_to_vector("values"))
    assert len(LogisticRegression(maxIter=1).fit(df).transform(df).collect()) == 4


def test_slice_tracks_applies_only_given_filters_and_reuses_archive(study):
    options = {"output_dir": study.output_dir}
    clean_df = study.table("clean_tracks")
    (ind,) = clean_df.filter("cohort = '2022'").selectExpr("min(ind)").first()
    assert_same_rows(
        tracks.slice_tracks(study.spark, study.input_dir, [ind], **options),
        clean_df.filter(clean_df.ind == ind),
    )
    archive_mtimes = get_file_mtimes(Path(study.path("track_archive")))
    recent_df = tracks.slice_tracks(
        study.spark, study.input_dir, start=date(2025, 1, 1), **options
    )
    assert_same_rows(
        recent_df, clean_df.filter("ts >= TIMESTAMP '2025-01-01 00:00:00Z'")
    )
    assert get_file_mtimes(Path(study.path("track_archive"))) == archive_mtimes


def test_single_individual_review_matches_full_review_and_writes_nothing(study):
    full_review = run_sql("candidate_review", study.input_dir)
    ind = max(full_review.to_pylist(), key=lambda row: row["n_visitors"])["ind"]
    output_mtimes = get_file_mtimes(Path(study.output_dir))
    review = natal.candidate_review(
        study.spark, study.input_dir, [ind], output_dir=study.output_dir
    )
    assert_same_rows(
        review,
        full_review.filter([owner == ind for owner in full_review["ind"].to_pylist()]),
    )
    assert get_file_mtimes(Path(study.output_dir)) == output_mtimes


def test_map_export_for_one_individual_and_day_overwrites_previous_layers(study):
    ind, night = (
        study.table("night_roosts")
        .orderBy("n", ascending=False)
        .select("ind", "night")
        .first()
    )
    maps.export_map_layers(
        study.spark, study.input_dir, [ind], night, night, output_dir=study.output_dir
    )

    def read_properties(layer: str) -> list[dict]:
        parts = Path(study.path(f"geojson/{layer}")).glob("part-*")
        return [
            json.loads(line)["properties"]
            for part in parts
            for line in part.read_text().splitlines()
        ]

    assert read_properties("roosts") == [
        {"ind": ind, "feature_no": 0, "label": str(night)}
    ]
    assert {
        (fix["ind"], fix["ts"][:10], fix["ts"][-1]) for fix in read_properties("fixes")
    } == {(ind, str(night), "Z")}
    assert maps.export_map_layers(
        study.spark, study.input_dir, ["none"], output_dir=study.output_dir
    ).isEmpty()


@pytest.mark.parametrize(
    ("job", "table"),
    [("merge_fix_revisions", "fixes"), ("merge_register_edits", "individuals")],
)
def test_merge_jobs_reject_changed_source_table(spark, tmp_path, job, table):
    study = Study(
        spark, write_study_tables(tmp_path / "in", fix_revisions=[]), tmp_path / "out"
    )
    run(study, job)
    write_study_tables(tmp_path / "in", **{table: generate_study_tables()[table][:1]})
    with pytest.raises(InputError, match=f"{table} changed since"):
        run(study, job)


def test_second_reclean_reports_no_changes(spark, flock_dir, tmp_path):
    study = Study(spark, flock_dir, tmp_path)
    assert [run(study, "reclean_after_register_edits").isEmpty() for _ in range(2)] == [
        False,
        True,
    ]


@pytest.mark.parametrize(
    "job", ["merge_fix_revisions", "merge_register_edits", "refresh_daily_range"]
)
def test_applying_corrections_is_idempotent(spark, flock_dir, tmp_path, job):
    study = Study(spark, flock_dir, tmp_path)
    run(study, job)
    existing_files = get_file_mtimes(tmp_path)
    assert_same_rows(run(study, job), run_sql(job, flock_dir))
    new_files = [
        path for path in tmp_path.rglob("*.parquet") if path not in existing_files
    ]
    assert all(spark.read.parquet(str(path)).isEmpty() for path in new_files)


def test_incremental_tables_reject_changed_settings(spark, flock_dir, tmp_path):
    for _ in range(2):
        Study(spark, flock_dir, tmp_path).pinned_path("live")
    with pytest.raises(SettingsError, match="began with other settings"):
        run(
            Study(spark, flock_dir, tmp_path, replace(DEFAULTS, max_kmh=80)),
            "stream_clean_tracks",
        )


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    study = Study(
        spark,
        write_study_tables(
            tmp_path_factory.mktemp("nothing"), **{name: [] for name in SCHEMAS}
        ),
    )
    study.build(RESULT_NAMES)
    return run_jobs_concurrently(request, lambda job: run(study, job))


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        ("build_study_outputs", 10),
        ("cleaning_audit", 7),
        ("daily_range_model", 7),
        ("dataset_summary", 1),
        ("roost_site_rank", 0),
        ("slice_tracks", 0),
        ("stream_tag_status", 0),
        ("age_class_model", 0),
        ("movement_states", 0),
        ("movement_strategies", 0),
        ("smooth_tracks", 0),
        ("corrected_communal_rate", 0),
    ],
)
def test_jobs_handle_empty_inputs(empty_results, job, n_rows):
    assert empty_results[job].result().num_rows == n_rows


@pytest.mark.parametrize(
    "wrong",
    [
        {"max_kmh": 0},
        {"max_km": "60"},
        {"cluster_dist_m": float("nan")},
        {"resample_limit": 2.5},
        {"resample_limit": True},
        {"season_months": [0, 5]},
        {"cohorts": [2020]},
        {"cohorts": "2020"},
        {"age_cutoff": "02-30"},
        {"epsg": 4326},
        {"capture_lat": None},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(SettingsError):
        Settings(**wrong)


@pytest.mark.parametrize(("suffix", "separator"), [(".toml", " = "), (".yaml", ": ")])
def test_settings_file_must_define_every_setting(tmp_path, suffix, separator):
    if suffix == ".yaml":
        pytest.importorskip("yaml")
    path = tmp_path / f"settings{suffix}"
    lines = [
        f"{name}{separator}{json.dumps(value)}"
        for name, value in asdict(DEFAULTS).items()
    ]
    with pytest.raises(SettingsError, match="no settings file"):
        Settings.from_file(path)
    for content, expected_error in (
        (lines[1:], "missing settings: epsg"),
        ([*lines, f"speed{separator}1"], "unknown"),
        (["{["], "read"),
    ):
        path.write_text("\n".join(content))
        with pytest.raises(SettingsError, match=expected_error):
            Settings.from_file(path)
    path.write_text("\n".join(lines))
    assert Settings.from_file(path) == DEFAULTS


def test_command_line(spark, flock_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    settings_path = tmp_path / "settings.json"
    output_dir = tmp_path / "out"
    cli.main(["settings"])
    settings_path.write_text(capsys.readouterr().out.replace("27571", "32631"))
    cli.main(
        [
            "build",
            flock_dir,
            str(output_dir),
            "--settings",
            str(settings_path),
            "--target",
            "clean_tracks",
        ]
    )
    cli.main(
        [
            "run",
            flock_dir,
            str(output_dir),
            "dataset_summary",
            "--settings",
            str(settings_path),
        ]
    )
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "clean_tracks",
        "reports",
    ]
    assert spark.read.parquet(f"{output_dir}/clean_tracks").schema["y"].metadata == {
        "crs": "EPSG:32631"
    }
    (ind,) = (
        spark.read.parquet(f"{output_dir}/clean_tracks").selectExpr("max(ind)").first()
    )
    slice_args = [
        "--settings",
        str(settings_path),
        "--individuals",
        ind,
        "none",
        "--start",
        "2001-01-01",
    ]
    cli.main(["run", flock_dir, str(output_dir), "slice_tracks", *slice_args])
    assert set(
        collect_tuples(spark.read.parquet(f"{output_dir}/reports/slice_tracks"), "ind")
    ) == {(ind,)}
    for invalid_args in (
        ["build", str(tmp_path), str(output_dir)],
        ["run", flock_dir, str(output_dir), "daily_range", *slice_args],
    ):
        with pytest.raises(SystemExit, match="2"):
            cli.main(invalid_args)
