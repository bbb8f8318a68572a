"""Fixes are stored losslessly and take less space than with Parquet's default settings."""

import pyarrow.parquet as pq

from tests.rows import session_settings
from trackframe.sources.tables import TIMESTAMP_TYPE_KEY, WRITE_OPTIONS, write_stage


def test_write_stage_is_lossless_and_smaller_than_default_parquet(spark, tmp_path):
    fixes = spark.range(30_000, numPartitions=1).selectExpr(
        "string(id div 600) AS ind",
        "timestamp_seconds(1600000000 + id * 900 + pmod(hash(id), 40)) AS ts",
        "round(48.8D + pmod(hash(id, 1), 20000) / 1e7D, 7) AS lat",
        "round(2.3D + pmod(hash(id, 2), 20000) / 1e7D, 7) AS lon",
    )
    with session_settings(spark, {TIMESTAMP_TYPE_KEY: "TIMESTAMP_MICROS"}):
        fixes.write.options(**WRITE_OPTIONS).parquet(str(tmp_path / "default"))
    write_stage(fixes, str(tmp_path / "stored"))
    (default_file,), (stage_file,) = (
        (tmp_path / name).glob("part-*") for name in ("default", "stored")
    )
    assert stage_file.stat().st_size < 0.8 * default_file.stat().st_size
    assert pq.read_table(stage_file).equals(pq.read_table(default_file))
