"""Map layers for GIS tools: WKT in Parquet or CSV, or newline-delimited GeoJSON in WGS84.

A ring with one vertex becomes a Point, with two a LineString, and with more a Polygon closed by its first vertex.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackframe.functions.expressions import derive, comma_join, aliased_exprs
from trackframe.functions.projection import DEFAULT_EPSG, from_epsg, unproject
from trackframe.sources.files import FileSystemClient
from trackframe.sources.tables import write_stage

FORMATS = ("parquet", "csv", "geojson")

_JSON_OPTIONS = """map(
    'ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
)"""


def _geometry_case_sql(ring: str, point: str, line: str, polygon: str) -> str:
    return (
        f"CASE size({ring}) WHEN 1 THEN {point} WHEN 2 THEN {line} ELSE {polygon} END"
    )


def _close_ring_sql(ring: str) -> str:
    return f"if(size({ring}) > 2, concat({ring}, slice({ring}, 1, 1)), {ring})"


def to_wkt(areas: DataFrame, epsg: int = DEFAULT_EPSG, ring: str = "hull") -> DataFrame:
    """Replace the ring column with a full-precision WKT ``geometry`` column, and add ``crs``."""
    template = _geometry_case_sql(
        ring, "'POINT (%s)'", "'LINESTRING (%s)'", "'POLYGON ((%s))'"
    )
    wkt = f"format_string({template}, array_join(transform({_close_ring_sql(ring)}, v -> concat_ws(' ', v.x, v.y)), ', '))"
    return derive(areas, geometry=wkt, crs=f"'EPSG:{epsg}'").drop(ring)


def from_wkt(layer: DataFrame, ring: str = "hull") -> DataFrame:
    """Parse WKT ``geometry`` into a ring column. This is the exact inverse of :func:`to_wkt`."""
    return derive(
        layer,
        __pairs=r"split(regexp_extract(geometry, r'\(+([^)]*)'), ', ')",
        __open="slice(__pairs, 1, size(__pairs) - int(startswith(geometry, 'POLYGON')))",
        __numbers="transform(__open, pair -> split(pair, ' '))",
        **{
            ring: "transform(__numbers, v -> struct(double(v[0]) AS x, double(v[1]) AS y))"
        },
    ).drop("geometry", "crs")


def build_geojson_features(
    df: DataFrame, geometry_type: str, positions: str, /, **properties: str
) -> DataFrame:
    """Build one GeoJSON ``feature`` per row at full coordinate precision. Arguments after ``df`` are SQL expressions.

    ``positions`` is an array of ``lon``/``lat`` structs, and must be a closed ring for polygons. Timestamps are in UTC.
    """
    coords_expr = f"array_join(transform({positions}, v -> concat('[', v.lon, ', ', v.lat, ']')), ', ')"
    depth = f"decode({geometry_type}, 'Point', 0, 'LineString', 1, 'Polygon', 2)"
    property_exprs = comma_join(
        f"{expr} AS `{name}`" for name, expr in properties.items()
    )
    template = """'{"type": "Feature", "properties": %s, "geometry": {"type": "%s", "coordinates": %s%s%s}}'"""
    return df.selectExpr(
        f"""format_string({template}, to_json(struct({property_exprs}), {_JSON_OPTIONS}),
                          {geometry_type}, repeat('[', {depth}), {coords_expr}, repeat(']', {depth})) AS feature"""
    )


def to_geojson(
    areas: DataFrame, epsg: int = DEFAULT_EPSG, ring: str = "hull"
) -> DataFrame:
    """Convert each area to a WGS84 GeoJSON ``feature``. Other columns become properties and must form a unique key."""
    names = [name for name in areas.columns if name != ring]
    rings = (
        areas.selectExpr(
            f"struct(* EXCEPT ({ring})) AS area",
            f"posexplode({ring}) AS (vertex_no, vertex)",
        )
        .select("area", "vertex_no", "vertex.*")
        .transform(unproject, from_epsg(epsg))
        .groupBy("area")
        .agg(
            *aliased_exprs(ring="sort_array(collect_list(struct(vertex_no, lon, lat)))")
        )
    )
    geom_type = _geometry_case_sql("ring", "'Point'", "'LineString'", "'Polygon'")
    return build_geojson_features(
        rings,
        geom_type,
        _close_ring_sql("ring"),
        **{name: f"area.`{name}`" for name in names},
    )


def write_features(features: DataFrame, path: str, gzip: bool = False) -> None:
    """Write GeoJSON features, one per line, replacing any existing layer. Set ``gzip`` to compress the files."""
    with FileSystemClient(features.sparkSession).replacing(path) as target:
        features.write.text(target, compression="gzip" if gzip else None)


def export_layer(
    areas: DataFrame,
    folder: str,
    layer: str,
    format: str = "parquet",
    epsg: int = DEFAULT_EPSG,
) -> str:
    """Export areas with a ``hull`` column to ``folder/layer``, replacing any existing layer, and return the path."""
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {format!r}")
    path = f"{folder}/{layer}"
    if format == "parquet":
        write_stage(to_wkt(areas, epsg), path)
    elif format == "csv":
        with FileSystemClient(areas.sparkSession).replacing(path) as target:
            to_wkt(areas, epsg).write.csv(
                target,
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
    else:
        write_features(to_geojson(areas, epsg), path)
    return path


def read_features(spark: SparkSession, path: str, properties: StructType) -> DataFrame:
    """Read a GeoJSON layer as one row per feature, with the given properties, ``geometry_type`` and ``coords``."""
    # Coordinate nesting depends on the geometry type, so read the coordinates as a string and parse them afterwards.
    schema = (
        StructType()
        .add("properties", properties)
        .add(
            "geometry", StructType().add("type", "string").add("coordinates", "string")
        )
    )
    pairs_expr = """CASE geometry.type
        WHEN 'Point' THEN array(from_json(geometry.coordinates, 'array<double>'))
        WHEN 'LineString' THEN from_json(geometry.coordinates, 'array<array<double>>')
        ELSE from_json(geometry.coordinates, 'array<array<array<double>>>')[0] END"""
    coords_expr = f"transform({pairs_expr}, pair -> struct(pair[0] AS lon, pair[1] AS lat)) AS coords"
    features = spark.read.schema(schema).json(path, mode="FAILFAST")
    return features.selectExpr(
        "properties.*", "geometry.type AS geometry_type", coords_expr
    )


def read_geojson_vertices(
    spark: SparkSession, path: str, properties: StructType
) -> DataFrame:
    """Read a GeoJSON layer as one row per coordinate pair, with the given properties of its feature."""
    vertices = read_features(spark, path, properties).selectExpr(
        "*", "posexplode(coords) AS (vertex_no, vertex)"
    )
    return vertices.selectExpr("* EXCEPT (coords, vertex)", "vertex.*")
