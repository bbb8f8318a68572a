"""Directory listings and marker files, using the same Hadoop FileSystem API that Spark uses to read tables."""

import posixpath
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUPERSEDED_SUFFIX = "_superseded"


class FileEntry(NamedTuple):
    name: str
    size: int
    modified_ms: int


class FileSystemClient:
    """File operations for local storage, HDFS and object stores."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def walk(self, path: str, prefix: str = "") -> Iterator[FileEntry]:
        """Yield the file at ``path``, or recursively all files under it, with names relative to ``path``."""
        fs, hadoop_path = self.locate(path)
        for entry in fs.listStatus(hadoop_path):
            name = entry.getPath().getName()
            if entry.isDirectory():
                yield from self.walk(f"{path}/{name}", f"{prefix}{name}/")
            else:
                yield FileEntry(
                    prefix + name, entry.getLen(), entry.getModificationTime()
                )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file to a temporary path and rename it, so that readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        fs, hadoop_path = self.locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.set_aside(path)
        self.move(temp_path, path)

    def touch_in_order(self, paths: Sequence[str]) -> None:
        """Set the files' modification times in increasing order, 1 ms apart, ending just before the current time."""
        for modified_ms, path in enumerate(
            paths, start=time.time_ns() // 1_000_000 - len(paths)
        ):
            fs, hadoop_path = self.locate(path)
            fs.setTimes(hadoop_path, modified_ms, -1)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self.locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def replacing(self, path: str) -> Iterator[str]:
        """Yield a staging path that replaces ``path`` if the block succeeds, or ``path`` itself if it is unused."""
        if not self.exists(path):
            yield path
            return
        staging_path = posixpath.join(
            posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
        )
        try:
            yield staging_path
        except BaseException:
            fs, hadoop_path = self.locate(staging_path)
            fs.delete(hadoop_path, True)
            raise
        self.set_aside(path)
        self.move(staging_path, path)

    def set_aside(self, path: str) -> None:
        """Move any existing data at ``path`` to the sibling ``_superseded`` directory instead of deleting it."""
        if self.exists(path):
            parent_dir, name = posixpath.split(path.rstrip("/"))
            self.move(
                path,
                posixpath.join(
                    parent_dir, SUPERSEDED_SUFFIX, f"{name}-{uuid.uuid4().hex}"
                ),
            )
