"""Versioned state tables for streaming jobs, committed once per micro-batch.

Plain Parquet has no in-place MERGE, so a keyed table updated by a stream is
kept as versions: micro-batch ``b`` writes the table's next contents to a
fresh folder, then commits by creating the marker ``_commits/<b>``.
Readers open the folder named by the newest marker.

* A micro-batch replayed after a restart finds its marker and skips the
  write, so a batch is applied exactly once even though Spark may run it
  again.
* A write that never committed is never read.  Its folder has a unique
  attempt name, so a retry does not collide with it.
* Nothing is deleted.  Old versions stay until an operator's retention job
  removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class VersionedTable:
    """A Parquet table at ``root`` whose contents change by committed versions."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _commits(self) -> list[tuple[int, str]]:
        fs, path = _fs(self.spark, f"{self.root}/_commits")
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            batch, _, folder = name.partition("@")
            if batch.isdigit() and folder:
                out.append((int(batch), folder))
        return sorted(out)

    def has_commits(self) -> bool:
        return bool(self._commits())

    def committed(self, batch_id: int) -> bool:
        return any(b == batch_id for b, _ in self._commits())

    def current(self) -> DataFrame:
        return self.as_of(None)

    def as_of(self, batch_id: int | None) -> DataFrame:
        """Contents as committed by ``batch_id`` (the newest commit not after it; all when None)."""
        folders = [folder for b, folder in self._commits() if batch_id is None or b <= batch_id]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{f}" for f in self._valid(folders)])

    def _valid(self, folders: list[str]) -> list[str]:
        """The committed folders, oldest first, that make up the contents."""
        return folders[-1:]

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the contents after micro-batch ``batch_id`` (once)."""
        if self.committed(batch_id):
            return
        folder = f"v{batch_id:012d}_{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.root}/{folder}")
        fs, marker = _fs(self.spark, f"{self.root}/_commits/{batch_id:012d}@{folder}")
        fs.create(marker, False).close()


class AppendedTable(VersionedTable):
    """A table to which every commit adds rows, so that a micro-batch writes no more than it brought."""

    def _valid(self, folders: list[str]) -> list[str]:
        return folders
