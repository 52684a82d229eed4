"""Results kept by the value of one column, so that a run replaces some values and leaves the others' files alone.

Every run writes to folders of its own and nothing is overwritten.  Which run
holds the current rows of a value is for a journal to say.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class PartitionFiles:
    """Parquet files in folders ``run=<run>/<key>=<value>``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str):
        self.spark, self.folder, self.schema, self.key = spark, folder.rstrip("/"), schema, key

    def write(self, rows: DataFrame, run: str) -> list[str]:
        """Store the rows of a run; returns the values of the key column that have any."""
        target = f"{self.folder}/run={run}"
        rows.hint("rebalance", self.key).write.partitionBy(self.key).parquet(target)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(target)
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        return [name.partition("=")[2] for f in found if (name := f.getPath().getName()).startswith(f"{self.key}=")]

    def read(self, runs: dict[str, str]) -> DataFrame:
        """The rows of the given values, each from the run named for it; no other folder is listed."""
        paths = [f"{self.folder}/run={run}/{self.key}={value}" for value, run in runs.items()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.folder).parquet(*paths).drop("run")


def current_runs(entries: Iterable[dict], replaced: str, filled: str) -> dict[str, str]:
    """For each value with rows, the last run that wrote it.

    ``replaced`` and ``filled`` name the lists in a journal entry of the values
    that its run took over, and of those for which it has rows.
    """
    current: dict[str, str] = {}
    for entry in entries:
        for value in map(str, entry[replaced]):
            current.pop(value, None)
        current |= dict.fromkeys(entry[filled], entry["run"])
    return current
