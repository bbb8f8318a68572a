"""Required schemas for the input tables, and schemas of the track tables derived from them."""

from trackframe.functions.geometry import RING_TYPE

Columns = dict[str, str]

FIX_SCHEMA: Columns = {
    "raw_id": "string",
    "ts": "timestamp",
    "lat": "double",
    "lon": "double",
    "battery": "double",
    "protocol": "string",
}
REGISTER_SCHEMA: Columns = {
    "ind": "string",
    "birthyear": "int",
    "cohort": "string",
    "ringed": "date",
    "tag_lost": "timestamp",
}
CSV_LINES_SCHEMA: Columns = {
    "file_id": "bigint",
    "line_no": "bigint",
    "line_text": "string",
}

INPUT_SCHEMAS: dict[str, Columns] = {
    "fixes": FIX_SCHEMA,
    "individuals": REGISTER_SCHEMA,
    "export_lines": CSV_LINES_SCHEMA,
    "register_lines": CSV_LINES_SCHEMA,
    "fix_revisions": {
        "revision_id": "bigint",
        "batch_no": "int",
        "event_id": "bigint",
        "withdrawn": "boolean",
    }
    | FIX_SCHEMA,
    "register_edits": {"edit_id": "bigint"} | REGISTER_SCHEMA,
    "areas": {
        "area_id": "bigint",
        "habitat": "string",
        "area_year": "int",
        "ring": RING_TYPE,
    },
    "capture_sites": {"site_id": "bigint", "lat": "double", "lon": "double"},
    "known_nests": {"ind": "string", "lat": "double", "lon": "double"},
}

# Maps each input to the table that holds its raw CSV lines.
LINE_TABLES = {"fixes": "export_lines", "individuals": "register_lines"}

TRACKS_SCHEMA: Columns = {
    "ind": "string",
    "ts": "timestamp",
    "lat": "double",
    "lon": "double",
    "battery": "double",
    "cohort": "string",
    "age": "int",
    "sunpos": "string",
    "x": "double",
    "y": "double",
}
FIX_ARCHIVE_SCHEMA: Columns = (
    {"event_id": "bigint"}
    | FIX_SCHEMA
    | {"revision_id": "bigint", "withdrawn": "boolean"}
)


def columns(ddl: str) -> Columns:
    """Columns from a schema string of simple types, such as ``"ind string, ts timestamp"``."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Columns) -> str:
    """Format a schema as a DDL string for readers and ``createDataFrame``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
