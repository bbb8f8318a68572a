"""Export a study as GeoJSON layers for mapping tools."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackframe.operators.selections import filter_located, slice_tracks
from trackframe.operators.sequences import with_position
from trackframe.operators.trajectories import chunk_tracks
from trackframe.plans.study import Study
from trackframe.sources.layers import (
    build_geojson_features,
    read_features,
    to_geojson,
    write_features,
)
from trackframe.tuning import MAX_UNCOMPRESSED_LAYER_FIXES

PROPERTIES_SCHEMA = "ind string, feature_no bigint, label string"


def export_map_layers(
    spark: SparkSession,
    input_dir: str,
    individuals: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    **options,
) -> DataFrame:
    """Write tracks, fixes, roosts and candidates as newline-delimited GeoJSON under ``geojson``, and read them back.

    Each feature has an individual, a per-individual sequence number, and a label: the sun phase of a fix, the night of
    a roost, or the rank of a candidate. The inclusive date range applies to all layers except the candidates.
    Feature text is highly repetitive, so exports with more than ``MAX_UNCOMPRESSED_LAYER_FIXES`` fixes are gzipped.
    """
    study = Study(spark, input_dir, **options)
    study.build(["night_roosts", "ranked_candidates"])
    fixes = filter_located(
        slice_tracks(study.table("clean_tracks"), individuals, start=start, end=end)
    )
    roosts = (
        slice_tracks(study.table("night_roosts"), individuals)
        .filter(
            f"night BETWEEN DATE '{start or date.min}' AND DATE '{end or date.max}'"
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY ind ORDER BY night) - 1 AS position"
        )
    )
    candidates = slice_tracks(study.table("ranked_candidates"), individuals).selectExpr(
        "ind", "area_rank - 1 AS feature_no", "string(area_rank) AS label", "hull"
    )
    track_chunks = chunk_tracks(fixes, columns=["lon", "lat"])
    layers = {
        "tracks": build_geojson_features(
            track_chunks,
            "'LineString'",
            "fixes",
            ind="ind",
            feature_no="piece_no",
            label="NULL",
        ),
        "fixes": _to_point_features(
            with_position(fixes.select("ind", "ts", "lon", "lat", "sunpos")),
            label="sunpos",
            ts="ts",
        ),
        "roosts": _to_point_features(roosts, label="string(night)"),
        "candidates": to_geojson(candidates, study.settings.epsg),
    }
    layer_dfs = []
    use_gzip = fixes.count() > MAX_UNCOMPRESSED_LAYER_FIXES.of(fixes)
    for name, features in layers.items():
        write_features(features, path := study.path(f"geojson/{name}"), gzip=use_gzip)
        stored_features = read_features(
            spark, path, StructType.fromDDL(PROPERTIES_SCHEMA)
        )
        layer_dfs.append(stored_features.selectExpr(f"'{name}' AS layer_name", "*"))
    return reduce(DataFrame.union, layer_dfs)


def _to_point_features(df: DataFrame, **properties: str) -> DataFrame:
    return build_geojson_features(
        df,
        "'Point'",
        "array(struct(lon, lat))",
        ind="ind",
        feature_no="position",
        **properties,
    )
