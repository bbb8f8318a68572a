"""Upserts and deletes on plain Parquet, using merge-on-read.

Each version is a directory containing only the changed rows, so a small batch never rewrites a large table. A
version is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the previous version
readable. Changes are periodically compacted into a snapshot. Concurrent writers are not supported.

A table may be partitioned by a period, such as the month. Readers can then prune partitions, and compaction
rewrites only the partitions that have changed.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackframe.functions.expressions import derive, comma_join
from trackframe.sources.files import FileSystemClient
from trackframe.sources.schemas import Columns, to_ddl
from trackframe.sources.tables import write_stage

NO_VERSION = -1
SNAPSHOT_INTERVAL = 16

KeyFilter = Callable[[DataFrame], DataFrame]
RowTransform = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A versioned table with one row per ``key``. The caller assigns version numbers, which makes writes idempotent.

    ``period`` is the SQL partition expression. It must return a date or a number that never changes for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: Sequence[str],
        period: str | None = None,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.key = list(key)
        self._period = period
        self._snapshot_every = snapshot_every
        self._files = FileSystemClient(spark)
        # Partition subdirectories of each committed version. Unpartitioned tables use the version directory itself.
        self._complete: dict[str, dict[int, list[str]]] = {
            "changes": {},
            "snapshot": {},
        }
        for name in self._files.names_in(path):
            kind, _, version = name.partition("-")
            if kind in self._complete:
                self._register(kind, int(version))

    @property
    def version(self) -> int:
        """The latest committed version, or ``NO_VERSION``."""
        return max(
            self._complete["changes"] | self._complete["snapshot"], default=NO_VERSION
        )

    def read(
        self,
        version: int | None = None,
        only: KeyFilter = lambda df: df,
        periods: Collection | None = None,
        with_version: bool = False,
    ) -> DataFrame:
        """Read the table as of a version (default: latest). Base rows are not shuffled when there are few changes.

        ``only`` must filter on key columns alone. It is applied before the merge to reduce the rows to be merged.
        ``periods`` limits the scan to those partitions. Partitions that were written only once skip the merge.
        ``with_version`` adds the ``_version`` that last changed each row.
        """
        as_of = self.version if version is None else version
        selected = (
            None if periods is None else {f"/_period={period}" for period in periods}
        )
        histories = [
            paths
            for part, paths in self._histories(as_of).items()
            if selected is None or part in selected
        ]
        df = only(self._scan([paths[0] for paths in histories if len(paths) == 1]))
        if to_merge := [paths for paths in histories if len(paths) > 1]:
            base = only(self._scan([paths[0] for paths in to_merge]))
            changes = only(
                self._scan([path for paths in to_merge for path in paths[1:]])
            )
            latest = changes if max(map(len, to_merge)) == 2 else self._newest(changes)
            df = df.unionByName(
                base.join(changes.select(self.key), self.key, "left_anti")
            ).unionByName(latest)
        return df.filter("NOT _deleted").selectExpr(
            *self.columns, *(["_version"] if with_version else [])
        )

    def changes(self, after: int) -> DataFrame:
        """Return the latest row for each key written after version ``after``, including ``_deleted`` tombstones."""
        versions = {
            version: parts
            for version, parts in self._complete["changes"].items()
            if version > after
        }
        changes = self._scan(
            [
                self._folder("changes", v) + part
                for v in versions
                for part in versions[v]
            ]
        )
        return (changes if len(versions) <= 1 else self._newest(changes)).drop(
            "_version"
        )

    def upsert(
        self, version: int, df: DataFrame, transform: RowTransform | None = None
    ) -> None:
        """Insert or replace rows as ``version``. This is a no-op if the table is already at that version or later.

        ``transform`` adds derived columns after the rows have been shuffled into their output partitions.
        """
        self._commit(version, derive(df, _deleted="false"), transform)

    def replace(self, version: int, stale: DataFrame, fresh: DataFrame) -> None:
        """Replace the stored rows in ``stale`` with ``fresh``, writing only the inserts, updates and deletes."""
        if self.version == NO_VERSION:
            self.upsert(version, fresh)
            return
        value_cols = [name for name in self.columns if name not in self.key]
        struct_expr = f"struct({comma_join(value_cols)})"
        joined = stale.selectExpr(*self.key, f"{struct_expr} AS _old").join(
            fresh.selectExpr(*self.key, f"{struct_expr} AS _new"), self.key, "full"
        )
        changes = derive(
            joined.filter("NOT _old <=> _new"),
            _row="nvl(_new, _old)",
            _deleted="_new IS NULL",
        )
        columns = (
            f"_row.{name}" if name in value_cols else name for name in self.columns
        )
        self._commit(version, changes.select(*columns, "_deleted"))

    def _commit(
        self, version: int, changes: DataFrame, transform: RowTransform | None = None
    ) -> None:
        if version <= self.version:
            return
        self._write(
            "changes", version, derive(changes, _version=f"{version}L"), transform
        )
        snapshot_version = max(self._complete["snapshot"], default=NO_VERSION)
        if (
            sum(v > snapshot_version for v in self._complete["changes"])
            >= self._snapshot_every
        ):
            # Keep tombstones so that a partition whose rows were all deleted still gets a snapshot directory.
            changed_paths = [
                path
                for paths in self._histories(version).values()
                if paths[1:]
                for path in paths
            ]
            self._write("snapshot", version, self._newest(self._scan(changed_paths)))

    def _write(
        self,
        kind: str,
        version: int,
        df: DataFrame,
        transform: RowTransform | None = None,
    ) -> None:
        partition_cols = ["_period"] if self._period else []
        if self._period:
            df = derive(df, _period=self._period).hint("rebalance", "_period")
        df = (transform(df) if transform else df).selectExpr(
            *self.columns, "_deleted", "_version", *partition_cols
        )
        # Sort by timestamp so that date filters can skip row groups using Parquet statistics.
        sort_cols = ["ts"] if "ts" in self.key else []
        write_stage(df, self._folder(kind, version), partition_cols, sort_cols)
        self._register(kind, version)

    def _register(self, kind: str, version: int) -> None:
        if "_SUCCESS" in (names := self._files.names_in(self._folder(kind, version))):
            partitions = [f"/{name}" for name in names if name.startswith("_period=")]
            self._complete[kind][version] = partitions if self._period else [""]

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version:010d}"

    def _histories(self, as_of: int) -> dict[str, list[str]]:
        """Return each partition's directories as of a version, oldest first, starting from its latest snapshot."""
        histories = defaultdict(list)
        for version, kind in sorted(
            (v, kind) for kind, versions in self._complete.items() for v in versions
        ):
            for partition in self._complete[kind][version] if version <= as_of else ():
                if kind == "snapshot":
                    histories[partition].clear()
                histories[partition].append(self._folder(kind, version) + partition)
        return histories

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = self.columns | {"_deleted": "boolean", "_version": "bigint"}
        if not paths:
            return (
                self.spark.range(0)
                .limit(0)
                .selectExpr(
                    *(f"cast(NULL AS {schema[name]}) AS {name}" for name in schema)
                )
            )
        return self.spark.read.schema(to_ddl(schema)).parquet(*paths)

    def _newest(self, changes: DataFrame) -> DataFrame:
        ranked = derive(
            changes,
            _age=f"row_number() OVER (PARTITION BY {comma_join(self.key)} ORDER BY _version DESC)",
        )
        return ranked.filter("_age = 1").drop("_age")
