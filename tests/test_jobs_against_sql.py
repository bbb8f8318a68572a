"""Every job whose result SQL can state returns exactly that result."""

from importlib.resources import files

import pytest
from pyspark.sql import DataFrame

from tests.comparison import assert_same_rows, run_sql
from tests.rows import LARGE_SCALE_CONF, run, run_jobs_concurrently, session_settings
from trackframe.plans import ingest, maintenance, sql
from trackframe.plans.catalog import JOBS
from trackframe.plans.study import Study

JOBS_WITH_SQL = [name for name in JOBS if files(sql).joinpath(f"{name}.sql").is_file()]
STREAMING_JOBS = [name for name in JOBS_WITH_SQL if name.startswith("stream_")]

# Between them, these take every path that only huge or skewed inputs would take.
SCALE_SENSITIVE_JOBS = [
    "refresh_daily_range",
    "reclean_after_register_edits",
    "clean_tracks",
    "cleaning_audit",
    "spike_runs",
    "resample_hourly",
    "tracking_coverage",
    "trajectories",
    "communal_roost_nights",
    "roost_commutes",
    "ranked_candidates",
    "pooled_cluster_areas",
    "export_territory_layer",
    "daytime_range",
    "home_range_polygons",
    "area_visits",
    "habitat_use",
    "area_centroids",
    "area_nearest_site",
    "dyad_association",
    "dyad_attraction",
    "visitor_counts",
    "visitor_timeline",
    "territory_tenure",
    "candidate_review",
    "regular_use_sweep",
]


@pytest.fixture(scope="module")
def study_results(request, study):
    def compute(job: str) -> DataFrame:
        needs_own_folder = JOBS[job].__module__ in (
            ingest.__name__,
            maintenance.__name__,
        )
        return (
            JOBS[job](study.spark, study.input_dir)
            if needs_own_folder
            else run(study, job)
        )

    return run_jobs_concurrently(request, compute)


@pytest.fixture(scope="module")
def huge_flock_results(request, spark, flock_dir):
    with session_settings(spark, LARGE_SCALE_CONF):
        flock = Study(spark, flock_dir)
        flock.build(["resample_hourly", "communal_roost_nights", "ranked_candidates"])
        return run_jobs_concurrently(request, lambda job: run(flock, job))


@pytest.fixture(scope="module")
def live_results(request, spark, flock_dir):
    return run_jobs_concurrently(request, lambda job: JOBS[job](spark, flock_dir))


@pytest.mark.parametrize(
    "job", [name for name in JOBS_WITH_SQL if name not in STREAMING_JOBS]
)
def test_job_matches_its_statement(study, study_results, job):
    assert_same_rows(study_results[job].result(), run_sql(job, study.input_dir))


def test_csv_files_give_the_clean_tracks_of_their_lines(study, tmp_path):
    for table, folder in (
        ("export_lines", "fixes.csv"),
        ("register_lines", "individuals.csv"),
    ):
        (tmp_path / folder).mkdir()
        for file_id, lines in (
            study.input(table).toPandas().sort_values("line_no").groupby("file_id")
        ):
            (tmp_path / folder / f"{file_id:020}.csv").write_bytes(
                "\n".join(lines.line_text).encode()
            )
    assert_same_rows(
        JOBS["ingest_csv_study"](study.spark, tmp_path),
        run_sql("ingest_csv_study", study.input_dir),
    )


@pytest.mark.parametrize("job", SCALE_SENSITIVE_JOBS)
def test_job_matches_on_odd_rows_as_if_they_were_huge(
    flock_dir, huge_flock_results, job
):
    expected = run_sql(job, flock_dir)
    assert expected.num_rows > 0
    assert_same_rows(huge_flock_results[job].result(), expected)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_live_table_matches_despite_late_and_replaced_fixes(
    flock_dir, live_results, job
):
    expected = run_sql(job, flock_dir)
    assert expected.num_rows > 0
    assert_same_rows(live_results[job].result(), expected)
