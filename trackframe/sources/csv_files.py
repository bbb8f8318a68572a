"""Parse CSV fix exports and register sheets, resolving columns from each file's header and validating every record.

Both parsers take rows of ``file_id``, ``line_no`` and ``line_text``, from a table or from :func:`read_lines`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackframe.functions import csv_text
from trackframe.functions.csv_text import ValueFormat, clean_line, split_record
from trackframe.functions.expressions import (
    derive,
    with_pushdown_barrier,
    aliased_exprs,
)
from trackframe.operators.joins import balanced_join
from trackframe.operators.numbering import number_rows
from trackframe.sources.schemas import CSV_LINES_SCHEMA
from trackframe.sources.scratch import materialize
from trackframe.sources.tables import require_columns, write_stage
from trackframe.tuning import repartition_across_cores

CsvLayout = Mapping[str, tuple[str, ValueFormat]]

# Maps each output column to its CSV header name and value format.
FIX_EXPORT_LAYOUT: CsvLayout = {
    "raw_id": ("individual-local-identifier", csv_text.TEXT),
    "ts": ("timestamp", csv_text.UTC_MICROS),
    "lat": ("location-lat", csv_text.NUMBER),
    "lon": ("location-long", csv_text.NUMBER),
    "battery": ("battery-charge-percent", csv_text.NUMBER),
    "protocol": ("orn:transmission-protocol", csv_text.TEXT),
}
REGISTER_SHEET_LAYOUT: CsvLayout = {
    "ind": ("ind", csv_text.TEXT),
    "birthyear": ("birthyear", csv_text.YEAR),
    "cohort": ("cohort", csv_text.TEXT),
    "ringed": ("ringed", csv_text.DATE),
    "tag_lost": ("tag_lost", csv_text.UTC_SECONDS),
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as numbered lines with ``file_name``. Files are numbered from 1 in name order.

    Large files are still read in splits. Lines are numbered within each split, then offset by the total line count
    of the file's preceding splits.
    """
    split_keys = ["file_name", "split_start"]
    lines = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    splits = lines.groupBy(*split_keys).agg(
        *aliased_exprs(n="count(*)", first_serial="min(serial)")
    )
    files = number_rows(lines.select("file_name").distinct(), "file_name", "file_no")
    offsets = derive(
        splits.join(files, "file_name"),
        before="sum(n) OVER (PARTITION BY file_name ORDER BY split_start) - n",
    )
    return balanced_join(
        lines, materialize(offsets), split_keys, spread_by=["serial"]
    ).selectExpr(
        "file_no + 1 AS file_id",
        "before + serial - first_serial + 1 AS line_no",
        "file_name",
        "line_text",
    )


def parse_lines(
    lines: DataFrame, layout: CsvLayout, required: Sequence[str] = ()
) -> DataFrame:
    """Parse each record into typed columns using its file's header, and add a validation ``status``.

    The status is ``bad_header`` if the header lacks a column, ``bad_shape`` for malformed quoting or a wrong field
    count, ``bad_value`` for an unparseable value or a missing required one, and ``ok`` otherwise. Parsed columns are
    populated only for ``ok`` records, and ``line_text`` only for rejected records.
    """
    source_cols = [
        name
        for name in require_columns(lines, CSV_LINES_SCHEMA, "CSV lines").columns
        if name != "line_text"
    ]
    records = derive(lines, _text=clean_line("line_text")).filter("_text != ''")
    headers = (
        records.groupBy("file_id")
        .agg(*aliased_exprs(_header_no="min(line_no)", _text="min_by(_text, line_no)"))
        .transform(
            derive,
            __names=split_record("_text"),
            _width="size(__names)",
            **{
                f"_at_{name}": f"int(array_position(__names, '{header}')) - 1"
                for name, (header, _) in layout.items()
            },
        )
        .drop("_text")
    )
    joined = balanced_join(
        repartition_across_cores(records),
        materialize(headers),
        ["file_id"],
        spread_by=["line_no"],
    )
    tokenized = derive(
        joined.filter("line_no > _header_no"), _fields=split_record("_text")
    )

    value_checks = (
        (
            f"__{name} IS NOT NULL"
            if name in required
            else f"(__{name} IS NOT NULL OR {fmt.is_blank(f'__field_{name}')})"
        )
        for name, (_, fmt) in layout.items()
    )
    parsed = derive(
        with_pushdown_barrier(tokenized, "_fields"),
        **{f"__field_{name}": f"get(_fields, _at_{name})" for name in layout},
        **{
            f"__{name}": fmt.parse(f"__field_{name}")
            for name, (_, fmt) in layout.items()
        },
        status=f"""CASE WHEN ({" AND ".join(f"_at_{name} >= 0" for name in layout)}) IS NOT TRUE THEN 'bad_header'
                        WHEN (size(_fields) = _width) IS NOT TRUE THEN 'bad_shape'
                        WHEN {" AND ".join(value_checks)} THEN 'ok'
                        ELSE 'bad_value' END""",
        **{name: f"if(status = 'ok', __{name}, NULL)" for name in layout},
    )
    return with_pushdown_barrier(parsed, "status").selectExpr(
        *source_cols,
        "status",
        *layout,
        "if(status = 'ok', NULL, line_text) AS line_text",
    )


def parse_fix_exports(lines: DataFrame) -> DataFrame:
    """Parse fix export lines into typed records."""
    return parse_lines(lines, FIX_EXPORT_LAYOUT)


def parse_register_sheets(lines: DataFrame) -> DataFrame:
    """Parse register sheet lines, marking all but the latest of each individual's valid entries as ``superseded``."""
    entries = materialize(parse_lines(lines, REGISTER_SHEET_LAYOUT, required=["ind"]))
    latest = (
        entries.filter("status = 'ok'")
        .groupBy("ind")
        .agg(*aliased_exprs(_newest="max(struct(file_id, line_no))"))
    )
    joined = balanced_join(
        entries, latest, ["ind"], "left", spread_by=["file_id", "line_no"]
    )
    status_expr = "if(struct(file_id, line_no) < _newest, 'superseded', status)"
    return derive(joined, status=status_expr).select(entries.columns)


PARSERS = {"fixes": parse_fix_exports, "individuals": parse_register_sheets}


def store_records(
    records: DataFrame, output_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``ok`` records to the table ``name`` and the rest to ``<name>_quarantine``, and return both tables."""
    parsed = materialize(records)
    valid_records = write_stage(
        parsed.filter("status = 'ok'").drop("line_text"), f"{output_dir}/{name}"
    )
    return valid_records, write_stage(
        parsed.filter("status != 'ok'"), f"{output_dir}/{name}_quarantine"
    )


def read_fixes(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid fixes from a CSV export or a directory of exports."""
    return (
        parse_fix_exports(read_lines(spark, path))
        .filter("status = 'ok'")
        .select(*FIX_EXPORT_LAYOUT)
    )


def read_individuals(spark: SparkSession, path: str) -> DataFrame:
    """Read each individual's latest valid entry from a register CSV or directory. Later file names take precedence."""
    return (
        parse_register_sheets(read_lines(spark, path))
        .filter("status = 'ok'")
        .select(*REGISTER_SHEET_LAYOUT)
    )
