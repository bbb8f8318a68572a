"""Tests for CSV input, map layers, the monthly archive and keyed tables."""

import csv
import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.rows import (
    create_df,
    collect_dicts,
    ring,
    session_settings,
    tracks,
    collect_tuples,
    utc,
)
from trackframe.functions.geometry import RING_TYPE
from trackframe.plans import ingest
from trackframe.sources import csv_files, layers, track_archive
from trackframe.sources.keyed_table import KeyedTable
from trackframe.sources.schemas import CSV_LINES_SCHEMA, REGISTER_SCHEMA, to_ddl
from trackframe.sources.tables import read_input, write_stage

HEADER = "individual-local-identifier,timestamp,location-lat,location-long,battery-charge-percent,orn:transmission-protocol"

# Synthetic CSV lines, most deliberately malformed, mapped to their expected parse status.
EXPORT_LINES = {
    '"A ""1"", B",2021-03-14 02:30:00.25,-4.5e1,+.5,NaN,""\r': "ok",
    ",,,,,": "ok",
    'A,2021-01-01 00:00:00,1.,2,3,"' + 'long, ""text"" ' * 20_000 + '"': "ok",
    "A,2021-01-01 00:00:00,1,2,3": "bad_shape",
    "A,2021-01-01 00:00:00,1,5,2,3,GPRS": "bad_shape",
    '"A,2021-01-01 00:00:00,1,2,3,GPRS': "bad_shape",
    'A"1,2021-01-01 00:00:00,1,2,3,GPRS': "bad_shape",
    '"A"1,2021-01-01 00:00:00,1,2,3,GPRS': "bad_shape",
    "A,2021-02-29 00:00:00,1,2,3,GPRS": "bad_value",
    "A,2021-01-01 24:00:00,1,2,3,GPRS": "bad_value",
    "A,2021-01-01 23:59:60,1,2,3,GPRS": "bad_value",
    "A,2021-01-01 00:00:00.1234567,1,2,3,GPRS": "bad_value",
    "A,2021-01-01,1,2,3,GPRS": "bad_value",
    "A,NaN,1,2,3,GPRS": "bad_value",
    'A,2021-01-01 00:00:00,"1,5",2,3,GPRS': "bad_value",
    "A,2021-01-01 00:00:00, 1,2,3,GPRS": "bad_value",
    "A,2021-01-01 00:00:00,1d,2,Infinity,GPRS": "bad_value",
    HEADER: "bad_value",
}


def test_each_export_line_gets_expected_parse_status(spark):
    files = [
        ["\r", f"\ufeff{HEADER}\r", *EXPORT_LINES, ""],
        [HEADER.replace("timestamp", "Timestamp"), "A,B"],
    ]
    lines = [
        (file_id, line_no, text)
        for file_id, texts in enumerate(files)
        for line_no, text in enumerate(texts, 1)
    ]
    parsed = collect_tuples(
        csv_files.parse_fix_exports(create_df(spark, to_ddl(CSV_LINES_SCHEMA), lines))
    )
    assert [row[2] for row in parsed] == [*EXPORT_LINES.values(), "bad_header"]
    assert parsed[0][3:] == (
        'A "1", B',
        utc("2021-03-14 02:30:00.25"),
        -45.0,
        0.5,
        None,
        None,
        None,
    )
    assert parsed[-1][3:] == (*[None] * 6, "A,B")


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for name in ("b.csv", "a.csv"):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, 301))
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines = collect_tuples(
            csv_files.read_lines(spark, str(tmp_path)),
            "file_id",
            "line_no",
            "line_text",
        )
    assert lines == [
        (file_id, n, f"{name} {n}")
        for file_id, name in ((1, "a.csv"), (2, "b.csv"))
        for n in range(1, 301)
    ]


@pytest.fixture
def csv_study(tmp_path) -> Path:
    """A synthetic study: one track in two exports with different column orders, and a corrected register entry."""
    file_contents = {
        "fixes.csv/1.csv": f"{HEADER}\nA001 [1],2021-06-01 12:00:00,48.8,2.3,50,GPRS\nbroken\n",
        "fixes.csv/2.csv": f"{','.join(HEADER.split(',')[::-1])}\r\nGPRS,49,2.3,48.8,2021-06-01 23:00:00,A001 [1]\r\n",
        "individuals.csv/2021.csv": "ind,birthyear,cohort,ringed,tag_lost\nA001,2020,2020,,\n",
        "individuals.csv/2022.csv": "cohort,ind,birthyear,ringed,tag_lost\n"
        "2021,A001,2021,2021-05-20,\n2022,A001,c. 2022,,\n",
    }
    for name, text in file_contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    return tmp_path / "in"


def test_csv_ingest_builds_clean_tracks_and_quarantines_malformed_lines(
    spark, csv_study, tmp_path
):
    for _ in range(2):
        clean_df = ingest.ingest_csv_study(
            spark, csv_study, output_dir=tmp_path / "out"
        )
        assert collect_tuples(clean_df, "ind", "cohort", "age", "sunpos") == [
            ("A001", "2021", 0, "day"),
            ("A001", "2021", 0, "night"),
        ]
    (bad_record,) = collect_dicts(
        spark.read.parquet(f"{tmp_path}/out/fixes_quarantine")
    )
    assert (
        Path(bad_record["file_name"]).name,
        bad_record["line_no"],
        bad_record["status"],
        bad_record["line_text"],
    ) == (
        "1.csv",
        3,
        "bad_shape",
        "broken",
    )


def test_csv_readers_accept_file_or_directory(spark, csv_study):
    assert collect_tuples(
        csv_files.read_fixes(spark, f"{csv_study}/fixes.csv/2.csv"), "lat", "battery"
    ) == [(48.8, 49.0)]
    register = csv_files.read_individuals(spark, f"{csv_study}/individuals.csv")
    assert collect_tuples(register) == [("A001", 2021, "2021", date(2021, 5, 20), None)]


def test_external_inputs_are_cast_to_expected_schema(spark, tmp_path):
    row = ("A001", 2021, "2021", None, datetime(2022, 3, 13, 2, 30))
    source_df = create_df(
        spark,
        "ind string, birthyear bigint, cohort string, ringed date, tag_lost timestamp_ntz",
        [row],
    )
    source_df.write.parquet(f"{tmp_path}/individuals.parquet")
    register = read_input(spark, str(tmp_path), "individuals")
    assert dict(register.dtypes) == REGISTER_SCHEMA and collect_tuples(
        register, "tag_lost"
    ) == [(utc("2022-03-13 02:30"),)]


SHAPES = {
    ' "quoted", \\ 🐦': ring((601_805.127_000_000_1, 1.2e7)),
    "line": ring((600_000.1, 1_127_000.2), (600_010.3, 1_127_000.4)),
    "triangle": ring(
        (600_000.0, 1_127_000.0),
        (600_030.0, 1_127_000.0),
        (600_000.0, 1_127_040.0 + 1 / 3),
    ),
}


@pytest.fixture
def areas(spark):
    return create_df(spark, f"ind string, hull {RING_TYPE}", SHAPES.items())


def test_layer_export_preserves_precision_and_overwrites_on_rerun(
    spark, areas, tmp_path
):
    layers.export_layer(areas.union(areas), str(tmp_path), "shapes")
    layer = spark.read.parquet(layers.export_layer(areas, str(tmp_path), "shapes"))
    assert collect_tuples(layer.selectExpr("split(geometry, ' ')[0]", "crs")) == [
        (geometry_type, "EPSG:27571")
        for geometry_type in ("LINESTRING", "POINT", "POLYGON")
    ]
    assert dict(collect_tuples(layers.from_wkt(layer))) == SHAPES
    assert len(list(tmp_path.glob("_superseded/shapes-*"))) == 1


def test_csv_and_geojson_layers_are_readable_by_standard_parsers(
    spark, areas, tmp_path
):
    layer_dir = Path(layers.export_layer(areas, str(tmp_path), "table", "csv"))
    rows = [
        row
        for part in layer_dir.glob("part-*")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert {row["ind"] for row in rows} == set(SHAPES)

    layer_dir = Path(layers.export_layer(areas, str(tmp_path), "features", "geojson"))
    features = [
        json.loads(line)
        for part in layer_dir.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    geometries = {
        feature["properties"]["ind"]: feature["geometry"] for feature in features
    }
    assert [geometries[ind]["type"] for ind in SHAPES] == [
        "Point",
        "LineString",
        "Polygon",
    ]
    (exterior,) = geometries["triangle"]["coordinates"]
    assert len(exterior) == 4 and exterior[0] == exterior[-1] == pytest.approx(
        [2.3365, 48.8435], abs=1e-4
    )
    assert (
        layers.read_geojson_vertices(
            spark, str(layer_dir), areas.select("ind").schema
        ).count()
        == 7
    )


def test_archive_read_prunes_month_partitions(spark, tmp_path):
    times = [
        "2021-01-31 23:59:59",
        "2021-02-01",
        "2021-03-05 23:59:59.999999",
        "2021-03-06",
        "2021-04-01",
    ]
    path = tmp_path / "archive"
    track_archive.write_archive(
        tracks(
            spark, [{"ind": ind, "ts": utc(time)} for ind in "AB" for time in times]
        ),
        str(path),
    )
    for part in path.glob("month=2021-04-01/*.parquet"):
        part.write_text("made unreadable for the test")
    actual = track_archive.read_archive(
        spark, str(path), ["A"], start=date(2021, 2, 1), end=date(2021, 3, 5)
    )
    assert collect_tuples(actual, "ind", "ts") == [
        ("A", utc(time)) for time in times[1:3]
    ]


def test_keyed_table_versions_survive_retries_failures_and_snapshots(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            {"id": "int", "value": "string"},
            ["id"],
            snapshot_every=3,
        )

    def create_batch(**ids_by_value):
        return create_df(
            spark,
            "id int, value string",
            [(key, value) for value, key in ids_by_value.items()],
        )

    table = open_table()
    assert table.read().isEmpty()
    table.upsert(0, create_batch(a=1, b=2, c=3))
    table.replace(1, stale=table.read(), fresh=create_batch(a=1, changed=2, d=4))
    assert collect_tuples(table.changes(after=0), "id", "_deleted") == [
        (2, False),
        (3, True),
        (4, False),
    ]
    table.upsert(1, create_batch(ignored=1))
    with pytest.raises(PySparkException):
        table.upsert(
            2,
            spark.range(9).selectExpr(
                "int(id) AS id", "if(id < 8, 'x', raise_error('stop')) AS value"
            ),
        )
    assert collect_tuples(open_table().read()) == [(1, "a"), (2, "changed"), (4, "d")]

    open_table().upsert(2, create_batch(restored=3, again=2))
    open_table().upsert(3, create_batch(last=1))
    assert len(list(tmp_path.glob("snapshot-*"))) == 1
    assert collect_tuples(open_table().read()) == [
        (1, "last"),
        (2, "again"),
        (3, "restored"),
        (4, "d"),
    ]
    assert collect_tuples(open_table().read(0)) == [(1, "a"), (2, "b"), (3, "c")]


def test_snapshot_rewrites_only_changed_partitions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"id": "int", "value": "string"},
        ["id"],
        "id div 10",
        snapshot_every=3,
    )
    table.upsert(
        0, create_df(spark, "id int, value string", [(1, "a"), (11, "b"), (21, "c")])
    )
    table.upsert(1, create_df(spark, "id int, value string", [(11, "changed")]))
    table.replace(2, stale=table.read(periods=[2]), fresh=table.read(periods=[]))
    assert sorted(path.name for path in tmp_path.glob("snapshot-*/_period=*")) == [
        "_period=1",
        "_period=2",
    ]
    assert collect_tuples(table.read()) == [(1, "a"), (11, "changed")]
    assert collect_tuples(table.read(1, periods=[1, 2])) == [(11, "changed"), (21, "c")]


def test_failed_overwrite_preserves_existing_table_and_session_conf(
    spark, areas, tmp_path
):
    original_conf = spark.conf.getAll
    failing_expr = "if(size(hull) < 3, ind, raise_error('stop')) AS ind"
    write_stage(areas, f"{tmp_path}/table")
    layers.export_layer(areas, str(tmp_path), "layer", "geojson")
    with pytest.raises(PySparkException):
        write_stage(areas.selectExpr(failing_expr, "hull"), f"{tmp_path}/table")
    with pytest.raises(PySparkException):
        layers.export_layer(
            areas.selectExpr(failing_expr, "hull"), str(tmp_path), "layer", "geojson"
        )
    assert (
        spark.read.parquet(f"{tmp_path}/table").count()
        == spark.read.text(f"{tmp_path}/layer").count()
        == 3
    )
    assert (
        spark.conf.getAll == original_conf
        and "spark.sql.parquet.outputTimestampType" not in original_conf
    )
