"""Jobs that build, resume or incrementally rebuild an entire study."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackframe.plans.outputs import DEFAULT_TARGETS, RESULT_NAMES
from trackframe.plans.study import Study
from trackframe.settings import DEFAULTS, Settings

# A sensitivity check: fixes within 20 minutes of the hour, and a season of June to October.
STRICTER_SETTINGS = {"resample_limit": 2, "season_months": (6, 7, 8, 9, 10)}


def build_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings | str = DEFAULTS,
    targets: Sequence[str] = DEFAULT_TARGETS,
) -> Study:
    """Build the targets with the given settings or settings file, reusing outputs that are up to date.

    The same call resumes an interrupted build and picks up changes to settings or inputs. Invalid settings and
    inputs are rejected before anything is written.
    """
    study = Study(
        spark,
        input_dir,
        output_dir,
        settings if isinstance(settings, Settings) else Settings.from_file(settings),
    )
    study.build(targets)
    return study


def build_study_outputs(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Build all results of a study, cleaning the tracks once, and return row and individual counts for each."""
    return build_study(spark, input_dir, targets=RESULT_NAMES, **options).inventory()


def resume_study_build(
    spark: SparkSession, input_dir: str, output_dir: str, **options
) -> DataFrame:
    """Resume an interrupted build and flag the results that were ``reused``."""
    study = build_study(spark, input_dir, output_dir, targets=RESULT_NAMES, **options)
    return study.inventory().withColumn(
        "reused", ~expr("output_name").isin(study.written)
    )


def rerun_changed_settings(
    spark: SparkSession, input_dir: str, changes: dict = STRICTER_SETTINGS, **options
) -> DataFrame:
    """Build a study, rerun it with changed settings, and flag the results that were ``rebuilt``."""
    baseline = build_study(spark, input_dir, targets=RESULT_NAMES, **options)
    rerun = build_study(
        spark,
        input_dir,
        baseline.output_dir,
        replace(baseline.settings, **changes),
        RESULT_NAMES,
    )
    return rerun.inventory().withColumn(
        "rebuilt", expr("output_name").isin(rerun.written)
    )
