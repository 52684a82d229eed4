"""From raw documents to token digests: filter, de-duplicate, mix and encode.

Each stage takes the documents that the one before it kept, as written to
Parquet, and returns those it keeps with the same columns.  The last returns
the encoded corpus.

A stage decides on slim rows: digests, fingerprints or token counts, with the
file and position that each document was read from.  The decision is applied by
these, so documents without an id, or with the id of another, are kept or
dropped each for itself.  A null text counts as empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.bpe import token_digests
from shelfwise.llm.exact import deduplicate, new_index
from shelfwise.llm.mixing import mix
from shelfwise.llm.quality import with_quality
from shelfwise.llm.simhash import simhash_groups
from shelfwise.llm.storage import run_folder, stored, table


PLACE = ("_read_from", "_read_at")  # identify a row of the Parquet files that a stage reads


def _placed(docs: DataFrame) -> DataFrame:
    """Adds the file and the position in it that each document was read from."""
    read = docs.metadataColumn("_metadata")
    return docs.select("*", read["file_path"].alias(PLACE[0]), read["row_index"].alias(PLACE[1]))


def _only(docs: DataFrame, kept: DataFrame, name: str) -> DataFrame:
    """The documents at the places that were kept.  These grow with the corpus, so they are merged in, never broadcast."""
    places = stored(kept.select(*PLACE), name)
    return _placed(docs).join(places.hint("merge"), list(PLACE), "left_semi").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return with_quality(docs, table(spark, sf_dir, "labels")).where("_quality.kept").select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return _only(docs, deduplicate(_placed(docs), new_index(spark), carry=PLACE).where("kept"), "unique-texts")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; those without an id come last."""
    groups = simhash_groups(_placed(docs), shingle=3, max_bits=2, carry=PLACE)
    heads = groups.groupBy("group_fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *PLACE)).alias("first")
    )
    return _only(docs, heads.select("first.*"), "group-heads")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the target shares of sources, languages and topics."""
    return _only(docs, mix(_placed(docs), carry=PLACE).where("chosen"), "drawn-documents")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the remaining documents."""
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    folder = run_folder(spark, "pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
