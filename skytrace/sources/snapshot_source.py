"""A landing folder as a Spark data source, for batches and streams.

    spark.dataSource.register(SnapshotSource)
    spark.read.format("snapshots").load("/data/adsb/raw")
    spark.readStream.format("snapshots").option("settle_s", 10).load("s3://bucket/raw")

Rows are those of ``landing.read_landing_folder`` before feeds are looked up.
A stream takes files by modification time and keeps the last one as its
offset.  Files younger than ``settle_s`` wait for the next batch, as others
with the same time may still appear.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "path string, feed_code string, file_name string, length bigint, landed_at timestamp, content binary"
TASK_BYTES, TASK_FILES = 64 << 20, 2_000       # of the files that a task reads
HELD_BYTES = 8 << 20                           # of bodies that a task holds before it passes them on


@dataclass
class Files(InputPartition):
    """Files that one task reads: path, size and modification time in milliseconds."""

    found: list[tuple[str, int, int]]


class SnapshotSource(DataSource):
    """Options: ``path``, ``suffixes`` (comma-separated, default .json,.json.gz) and ``settle_s`` (default 5)."""

    @classmethod
    def name(cls) -> str:
        return "snapshots"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return SnapshotReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return SnapshotStream(self.options)


class Landing:
    """Lists and reads the files of a landing folder, on any storage that Arrow can open."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.suffixes = tuple(s.strip() for s in options.get("suffixes", ".json,.json.gz").split(","))
        self.settle_s = float(options.get("settle_s", 5))

    def _storage(self) -> tuple[fs.FileSystem, str, str]:
        """The file system, the folder in it, and what precedes its paths in Spark's."""
        uri = self.path.replace("file:/", "/", 1) if self.path.startswith("file:/") and not self.path.startswith("file://") else self.path
        storage, folder = fs.FileSystem.from_uri(uri)
        return storage, folder, "file:" if isinstance(storage, fs.LocalFileSystem) else self.path.split("://")[0] + "://"

    def files(self, after: int = -1, up_to: int | None = None) -> list[tuple[str, int, int]]:
        """Files that are not empty with a modification time after the one and up to the other, oldest first."""
        storage, folder, _ = self._storage()
        found = [(f.path, f.size, f.mtime_ns // 1_000_000) for f in storage.get_file_info(fs.FileSelector(folder, recursive=True))
                 if f.type == fs.FileType.File and f.size and f.path.endswith(self.suffixes)]
        return sorted((f for f in found if f[2] > after and (up_to is None or f[2] <= up_to)), key=lambda f: (f[2], f[0]))

    def split(self, files: list[tuple[str, int, int]]) -> list[Files]:
        """Files dealt into tasks of bounded size."""
        tasks, size = [Files([])], 0
        for file in files:
            if tasks[-1].found and (size + file[1] > TASK_BYTES or len(tasks[-1].found) == TASK_FILES):
                tasks.append(Files([]))
                size = 0
            tasks[-1].found.append(file)
            size += file[1]
        return tasks

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        storage, _, prefix = self._storage()
        held, size = [], 0
        for path, length, modified in partition.found:
            with storage.open_input_stream(path, compression=None) as file:
                held.append((prefix + path, path.split("/")[-2], path.split("/")[-1], length, modified, file.read()))
            size += length
            if size > HELD_BYTES:
                yield self._batch(held)
                held, size = [], 0
        if held:
            yield self._batch(held)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        path, code, name, length, modified, content = zip(*rows)
        times = pa.array([m * 1000 for m in modified], pa.int64()).cast(pa.timestamp("us", tz="UTC"))
        return pa.RecordBatch.from_arrays([pa.array(path), pa.array(code), pa.array(name), pa.array(length, pa.int64()), times, pa.array(content, pa.binary())],
                                          names=["path", "feed_code", "file_name", "length", "landed_at", "content"])


class SnapshotReader(Landing, DataSourceReader):
    """All files that are there now."""

    def partitions(self) -> list[Files]:
        return self.split(self.files())


class SnapshotStream(Landing, DataSourceStreamReader):
    """Files in the order of their modification times."""

    def initialOffset(self) -> dict:
        return {"landed_ms": -1}

    def latestOffset(self) -> dict:
        files = self.files(up_to=int((time.time() - self.settle_s) * 1000))
        return {"landed_ms": files[-1][2] if files else -1}

    def partitions(self, start: dict, end: dict) -> list[Files]:
        return self.split(self.files(start["landed_ms"], end["landed_ms"]))
