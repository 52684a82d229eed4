"""Spark session settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast, skew
# splits, partition coalescing), business time without zone shifts, and no
# web UI for batch runs.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shelfwise", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the running context or from ``spark.checkpoint.dir``.  When the
    session names neither, the folder ``_checkpoints`` under the SQL warehouse
    (the catalog's shared store) is registered, so lineage is never cut into a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


# Stored bytes of a source table for each partition of a shuffle.
BYTES_PER_PARTITION = 8 << 20
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Shuffled bytes up to which adaptive execution joins small partitions.  Rows take
# some twenty times as much memory once they are unpacked, sorted and aggregated.
JOINED_PARTITION = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
BYTES_JOINED = 16 << 20


def deal_by_size(spark: SparkSession, path: str) -> None:
    """Let shuffles start from more partitions when a source table is large, so that no task's share grows with it.

    Adaptive execution joins partitions that turn out small, up to ``BYTES_JOINED``.  The number is only ever raised,
    the size of joined partitions only lowered.
    """
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(JOINED_PARTITION)) > BYTES_JOINED:
        spark.conf.set(JOINED_PARTITION, str(BYTES_JOINED))
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    stored = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getContentSummary(folder).getLength()
    current = int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if (wanted := -(-stored // BYTES_PER_PARTITION)) > current:
        spark.conf.set(FIRST_PARTITIONS, str(wanted))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once, written to the shared checkpoint folder and read back.

    Use it for a result that a job reads several times.  Unlike ``checkpoint()``
    it does not compute the rows twice, and later scans read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Pandas UDFs and grouped-map functions are pickled by reference to their
    module, so executors must import ``shelfwise``.  The package is zipped on
    the Spark driver and registered with ``addPyFile``, which distributes it
    like ``--py-files``.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="shelfwise-pkg-"), "shelfwise.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join("shelfwise", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
