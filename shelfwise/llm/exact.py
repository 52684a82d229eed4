"""Exact de-duplication against a persistent index of text digests."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored, table

# Reference SQL: a row per document with the document that stays.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


class DigestIndex:
    """A catalog table (digest, keep_id) of all texts seen, bucketed and sorted by digest.

    Looking up a batch is a sort-merge anti-join in which only the batch is
    shuffled; the index is read bucket by bucket, in order.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, buckets

    def rows(self) -> DataFrame | None:
        return self.spark.table(self.name) if self.spark.catalog.tableExists(self.name) else None

    def add(self, found: DataFrame) -> None:
        """Append the digests that the index lacks; ``found`` has one row per digest."""
        known = self.rows()
        fresh = found.select("digest", "keep_id")
        if known is not None:
            fresh = fresh.join(known.hint("merge"), "digest", "left_anti")
        (
            fresh.repartition(self.buckets, "digest").write.mode("append").format("parquet")
            .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name)
        )


def deduplicate(
    docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), a row for each input row; new texts enter the index.

    Texts are equal if they are identical.  Of equal texts in the batch the row
    with the largest id stays, unless an earlier batch already has the text;
    then that document stays and none of this batch.  ``group_size`` counts the
    equal rows of the batch.  Running a batch again gives the same answer.

    A null text counts as empty.  Of rows that repeat both id and text, one
    stays.  A row without an id stays only if no equal row has one.  Columns
    named in ``carry`` are returned as well; others are ignored.
    """
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("doc_id"),
            F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)).alias("digest"),
            *carry,
        ),
        "digests",
    )
    groups = stored(
        rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("top"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.col("top.doc_id").alias("keep_id"), "top.row", "group_size"),
        "digest-groups",
    )
    index.add(groups)
    settled = stored(
        groups.drop("keep_id").withColumnRenamed("row", "top").join(index.rows(), "digest"), "settled-digests"
    )
    return rows.join(settled, "digest").select(
        "doc_id", "keep_id", "group_size",
        ((F.col("row") == F.col("top")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), *carry,
    )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index under a name of its own in the current database."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}")


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document that stays for every document, over the whole table as the first batch of an index."""
    return deduplicate(table(spark, source_dir, "documents"), new_index(spark))
