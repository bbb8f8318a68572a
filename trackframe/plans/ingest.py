"""Jobs that ingest a study's raw CSV files.

Exports are read from ``fixes.csv`` and register sheets from ``individuals.csv`` in the input directory; each may be
a file or a directory. If these are missing, the jobs fall back to the ``export_lines`` and ``register_lines`` tables.
"""

from pyspark.sql import DataFrame, SparkSession

from trackframe.plans.study import CsvStudy


def _union_accepted_and_quarantined(study: CsvStudy, name: str) -> DataFrame:
    accepted, quarantined = study.parse_csv(name)
    return accepted.unionByName(quarantined.drop("line_text"))


def read_fix_exports(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Parse fix exports into typed columns using each file's header, and assign every line a status.

    Valid fixes are written to ``fixes``, and the other lines to ``fixes_quarantine`` with their raw text.
    """
    return _union_accepted_and_quarantined(
        CsvStudy(spark, input_dir, **options), "fixes"
    )


def read_register_sheets(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Parse register sheets into typed columns using each sheet's header, and assign every line a status.

    Each individual's latest valid record is written to ``individuals``, and the rest to ``individuals_quarantine``.
    """
    return _union_accepted_and_quarantined(
        CsvStudy(spark, input_dir, **options), "individuals"
    )


def ingest_csv_study(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Ingest fix exports and register sheets, and build the ``clean_tracks`` table in one run.

    Malformed lines are quarantined with their file, line number and reason, and never fail the job.
    """
    return CsvStudy(spark, input_dir, **options).table("clean_tracks")
