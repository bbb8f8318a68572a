"""Manage a study's output directory, building tables lazily and reusing them until they become stale."""

import hashlib
import json
import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, lit
from pyspark.sql.types import StructType

from trackframe.functions.expressions import aliased_exprs
from trackframe.operators.loading import kept
from trackframe.plans.outputs import DEFAULT_TARGETS, OUTPUTS, RESULT_NAMES
from trackframe.session import in_side_session
from trackframe.settings import DEFAULTS, Settings, SettingsError
from trackframe.sources import csv_files, layers
from trackframe.sources.files import FileEntry, FileSystemClient
from trackframe.sources.schemas import INPUT_SCHEMAS, LINE_TABLES
from trackframe.sources.scratch import new_scratch_path
from trackframe.sources.tables import (
    InputError,
    input_path,
    read_input,
    read_stage,
    require_columns,
    with_crs,
    write_stage,
)

log = logging.getLogger(__name__)

BUILD_METADATA_FILE = "_built_with.json"
SETTINGS_FILE = "_settings.json"
INPUTS_FILE = "_inputs.json"

# Aggregates that count the input rows removed by each rule. They require the ``removed_by`` and ``copies`` columns.
REMOVAL_COUNT_EXPRS = {
    "lost_tag": "nvl(sum(if(removed_by = 'lost_tag', copies, 0)), 0)",
    "speed": "count(if(removed_by = 'speed', 1, NULL))",
    "distance": "count(if(removed_by = 'distance', 1, NULL))",
}


class Study:
    """Read input tables from ``input_dir`` and build the derived output tables in ``output_dir``.

    Inputs are read from ``<name>.parquet``; fixes and individuals may instead be a ``<name>.csv`` file or directory.
    Each build ends by recording its settings, inputs and data files. The output is reused only while all three match.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.input_dir = str(input_dir)
        self.settings = settings
        self.output_dir = str(output_dir or new_scratch_path(spark, "study")).rstrip(
            "/"
        )
        self.written: list[str] = []
        self._files = FileSystemClient(spark)
        self._frames: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, str] = {}
        self._locks = {name: Lock() for name in (*INPUT_SCHEMAS, *OUTPUTS)}

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def pinned_path(self, name: str, *inputs: str) -> str:
        """Return an incremental table's path, raising if the settings or ``inputs`` changed since it was created."""
        if (
            Settings(**self._pin(name, SETTINGS_FILE, self.settings.to_json()))
            != self.settings
        ):
            raise SettingsError(
                f"{self.path(name)} began with other settings; use those in its {SETTINGS_FILE}, or another folder"
            )
        return self.path_for_inputs(name, *inputs)

    def path_for_inputs(self, name: str, *inputs: str) -> str:
        """Return the path of a table that requires fixed ``inputs``, raising if they changed since it was created."""
        current = {source: self._recipe(source) for source in inputs}
        pinned = self._pin(name, INPUTS_FILE, json.dumps(current)) if inputs else {}
        if changed := [
            source for source in inputs if pinned.get(source) != current[source]
        ]:
            raise InputError(
                f"{' and '.join(changed)} changed since {self.path(name)} began; use another folder"
            )
        return self.path(name)

    def input(self, name: str, **extra_columns: str) -> DataFrame:
        """Return an input table, validating its standard schema and any ``extra_columns`` the caller requires."""
        with self._locks[name]:
            if name not in self._frames:
                self._frames[name] = self._read(name)
        return require_columns(self._frames[name], extra_columns, name)

    def input_files(self, name: str) -> set[FileEntry]:
        """Return an input's data files, with names relative to the input path."""
        entries = self._files.walk(self._source(name))
        return {
            entry
            for entry in entries
            if not any(part.startswith(("_", ".")) for part in entry.name.split("/"))
        }

    def table(self, name: str) -> DataFrame:
        """Read one of the ``OUTPUTS`` from storage, building it first if it is missing or stale."""
        with self._locks[name]:
            if name not in self._frames:
                stored_df = self._current(name) or self._write(name)
                self._frames[name] = (
                    layers.from_wkt(stored_df) if OUTPUTS[name].is_layer else stored_df
                )
        return self._frames[name]

    def build(self, targets: Sequence[str] = DEFAULT_TARGETS) -> None:
        """Bring only the targets and their dependencies up to date. Independent targets are built concurrently."""
        if unknown := [name for name in targets if name not in OUTPUTS]:
            raise ValueError(f"unknown outputs {unknown}; choose from {list(OUTPUTS)}")
        with ThreadPoolExecutor(len(targets) or 1) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self.table), name)
                for name in targets
            ]
        for future in futures:
            future.result()

    def save(self, name: str, df: DataFrame, **layout: Sequence[str]) -> DataFrame:
        """Write a table to the output directory, tagged with its CRS, and read it back."""
        return write_stage(with_crs(df, self.settings.epsg), self.path(name), **layout)

    def record(self, name: str) -> dict | None:
        """Return an output's build metadata, including ``removed`` counts per rule, or None if no build completed."""
        path = f"{self.path(name)}/{BUILD_METADATA_FILE}"
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def inventory(self, names: Sequence[str] = RESULT_NAMES) -> DataFrame:
        """Count the rows and distinct individuals in each output."""
        # Add a placeholder row with n = 0 per output so that empty outputs are reported with zero counts.
        output_dfs = [
            self.table(name).selectExpr(f"'{name}' AS output_name", "ind", "1L AS n")
            for name in names
        ]
        placeholder_df = self.spark.sql(
            "SELECT explode(:names), NULL, 0L", {"names": array(*map(lit, names))}
        )
        union_df = reduce(DataFrame.union, [*output_dfs, placeholder_df])
        return union_df.groupBy("output_name").agg(
            *aliased_exprs(n_rows="sum(n)", n_individuals="count(DISTINCT ind)")
        )

    def parse_csv(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Parse a CSV input, then write and return a typed table and a quarantine table of rejected lines."""
        source_path = self._source(name)
        lines = (
            csv_files.read_lines(self.spark, source_path)
            if source_path.endswith(".csv")
            else self.input(LINE_TABLES[name])
        )
        return csv_files.store_records(
            csv_files.PARSERS[name](lines), self.output_dir, name
        )

    def _pin(self, name: str, filename: str, json_text: str) -> dict:
        """Write a table's JSON metadata file if it does not exist, then return the stored contents."""
        if not self._files.exists(metadata_path := f"{self.path(name)}/{filename}"):
            self._files.write_text(metadata_path, json_text)
        return json.loads(self._files.read_text(metadata_path))

    def _check_inputs(self, names: Sequence[str]) -> None:
        """Fail fast on missing or invalid inputs, before any CSV input is parsed and written."""
        for name in names:
            if (source_path := self._source(name)) == input_path(self.input_dir, name):
                self.input(name)
            elif not source_path.endswith(".csv"):
                self.input(LINE_TABLES[name])

    def _read(self, name: str) -> DataFrame:
        if self._source(name) == input_path(self.input_dir, name):
            return read_input(self.spark, self.input_dir, name)
        return self.parse_csv(name)[0]

    def _current(self, name: str) -> DataFrame | None:
        metadata = self.record(name)
        if (
            metadata
            and metadata["recipe"] == self._recipe(name)
            and metadata["files"] == self._content(name)
        ):
            return read_stage(
                self.spark, self.path(name), StructType.fromJson(metadata["schema"])
            )
        return None

    def _write(self, name: str) -> DataFrame:
        spec = OUTPUTS[name]
        dependency_state = self._recipe(name)
        self._check_inputs([source for source in spec.sources if source not in OUTPUTS])
        source_dfs = [
            self.table(source) if source in OUTPUTS else self.input(source)
            for source in spec.sources
        ]
        df = spec.compute(self.settings, *source_dfs)
        removal_counts = {}
        if "removed_by" in df.columns:
            with in_side_session(df) as flagged_df:
                observation = Observation()
                schema = self.save(
                    name,
                    kept(
                        flagged_df.observe(
                            observation, *aliased_exprs(**REMOVAL_COUNT_EXPRS)
                        )
                    ),
                ).schema
                stored_df, removal_counts = (
                    read_stage(self.spark, self.path(name), schema),
                    observation.get,
                )
        else:
            df = layers.to_wkt(df, self.settings.epsg) if spec.is_layer else df
            stored_df = self.save(name, df, **spec.layout)
        metadata = {
            "recipe": dependency_state,
            "removed": removal_counts,
            "files": self._content(name),
            "schema": stored_df.schema.jsonValue(),
        }
        self._files.write_text(
            f"{self.path(name)}/{BUILD_METADATA_FILE}", json.dumps(metadata, indent=2)
        )
        self.written.append(name)
        log.info(
            "wrote %s%s",
            self.path(name),
            f"; fixes removed: {removal_counts}" if removal_counts else "",
        )
        return stored_df

    def _recipe(self, name: str) -> dict:
        """Return the settings and input fingerprints that a table depends on, directly or transitively."""
        if name not in OUTPUTS:
            if name not in self._fingerprints:
                self._fingerprints[name] = _hash_entries(self.input_files(name))
            return {f"input:{name}": self._fingerprints[name]}
        direct_settings = {
            setting: getattr(self.settings, setting)
            for setting in OUTPUTS[name].settings
        }
        return reduce(
            dict.__or__,
            map(self._recipe, OUTPUTS[name].sources),
            json.loads(json.dumps(direct_settings)),
        )

    def _content(self, name: str) -> str:
        """Hash the names and sizes of an output's data files."""
        entries = self._files.walk(self.path(name))
        return _hash_entries(
            (entry.name, entry.size)
            for entry in entries
            if not entry.name.startswith(("_", "."))
        )

    def _places(self, name: str) -> list[str]:
        """Return the candidate paths for an input, in order of precedence."""
        csv_paths = (
            [f"{self.input_dir}/{name}.csv"] if name in csv_files.PARSERS else []
        )
        return [input_path(self.input_dir, name), *csv_paths]

    def _source(self, name: str) -> str:
        for path in self._places(name):
            if self._files.exists(path):
                return path
        raise InputError(f"{name}: there is no {' and no '.join(self._places(name))}")


class CsvStudy(Study):
    """A study that always parses fixes and individuals from CSV files, falling back to the raw ``LINE_TABLES``."""

    def _places(self, name: str) -> list[str]:
        if name not in LINE_TABLES:
            return super()._places(name)
        return [
            f"{self.input_dir}/{name}.csv",
            input_path(self.input_dir, LINE_TABLES[name]),
        ]


def _hash_entries(entries: Iterable[tuple]) -> str:
    return hashlib.sha256(json.dumps(sorted(entries)).encode()).hexdigest()
