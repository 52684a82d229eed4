"""An append-only log of small entries in the shared storage, safe for any number of writers at once.

Every entry is a file of its own, created exclusively: writers never touch each
other's entries, and two that try to add the same entry can't both succeed.
Entries are few (a handful per run of a job), so they are read without a Spark job.
"""

from __future__ import annotations

import datetime as dt
import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class EntryExistsError(RuntimeError):
    """Another writer has added this entry before."""


class Journal:
    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self._folder = folder.rstrip("/")
        root = self._jvm.org.apache.hadoop.fs.Path(self._folder)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def append(self, name: str, **entry: str | int | list | None) -> None:
        """Add an entry under a name of letters, digits, ``_``, ``-`` and ``.`` that no entry has yet."""
        entry["logged_at"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
        path = self._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}.json")
        try:
            out = self._fs.create(path, False)
        except Py4JJavaError as e:
            if self._fs.exists(path):
                raise EntryExistsError(name) from e
            raise
        try:
            out.write(bytearray(json.dumps(entry).encode()))
        finally:
            out.close()

    def entries(self, prefix: str = "") -> list[dict]:
        """The entries whose names start with ``prefix``, oldest first, each with its ``name`` and ``logged_at``."""
        found = self._fs.globStatus(self._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{prefix}*.json"))
        read = []
        for status in found or []:
            stream = self._fs.open(status.getPath())
            try:
                text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text:  # an empty file is an entry that is being written
                entry = json.loads(text)
                entry["logged_at"] = dt.datetime.fromisoformat(entry["logged_at"])
                read.append(entry | {"name": status.getPath().getName().removesuffix(".json")})
        return sorted(read, key=lambda e: (e["logged_at"], e["name"]))
