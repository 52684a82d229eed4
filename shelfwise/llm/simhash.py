"""Near-duplicate documents by SimHash, with an index over fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfwise.llm.components import component_labels, local_roots
from shelfwise.llm.storage import stored, table
from shelfwise.session import ship_package

SEED = 42
BYTES = 8
DENSE_GROUP = 256  # posting lists up to this length are compared as one matrix


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the ASCII-lower-cased text's word shingles; 0 without words.

    Words are separated by ASCII white space.  A text of fewer words than a
    shingle is one shingle.  A bit is set if over half of the shingle hashes
    set it.
    """
    words = text.lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle: int, carry: Sequence[str] = ()
) -> DataFrame:
    """(fp, doc_id, *carry): every row's signed 64-bit fingerprint and id; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.large_binary())
            marks = [fingerprint(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks, pa.int64()), *batch.columns[1:]], ["fp", *batch.schema.names[1:]]
            )

    kept = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), *carry)
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).cast("bigint").alias("doc_id"), *carry)
    return rows.mapInArrow(hashed, StructType([StructField("fp", LongType()), *kept.schema]))


def _near_in_list(marks: np.ndarray, free: int, max_bits: int) -> list[int]:
    """Links of one posting list as flat pairs (root, member), a spanning forest of all its near pairs.

    ``free`` masks the bits in which the list's fingerprints may differ.
    """
    marks = np.unique(np.asarray(marks, dtype=np.int64)).view(np.uint64)
    if len(marks) <= DENSE_GROUP:
        a, b = np.nonzero(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= max_bits)
    else:
        marks = np.sort(marks)
        bits = [1 << i for i in range(64) if free >> i & 1]
        found = []
        for k in range(1, max_bits + 1):
            for flips in combinations(bits, k):
                other = marks ^ np.uint64(sum(flips))
                at = np.minimum(np.searchsorted(marks, other), len(marks) - 1)
                hit = np.nonzero(marks[at] == other)[0]
                found.append((hit, at[hit]))
        a, b = (np.concatenate(x) for x in zip(*found))
    root = local_roots(len(marks), a, b)
    member = np.nonzero(root != np.arange(len(marks)))[0]
    return np.stack([marks[root[member]], marks[member]], axis=1).view(np.int64).ravel().tolist()


def near_fingerprints(marks: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that join all distinct fingerprints within ``max_bits`` bits, directly or in a chain.

    Fingerprints that differ in k bits share at least 8-k of their 8 bytes in
    place.  The inverted index therefore has a posting list for every choice of
    8-k positions and the bytes found there: two fingerprints meet in a list
    exactly if their tally of shared positional bytes reaches the guaranteed
    minimum.  (A list for each single byte would hold a 256th of all rows.)
    All members of a list differ in k bytes only, so a list is bounded by
    256**k fingerprints whatever the corpus.  Its pairs are then verified by
    bit distance, and a spanning forest of them is returned instead of all.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    free = [sum(0xFF << 8 * p for p in positions) for positions in combinations(range(BYTES), max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in free]

    @F.pandas_udf("array<bigint>")
    def verified(which: pd.Series, lists: pd.Series) -> pd.Series:
        return pd.Series([_near_in_list(m, free[i], max_bits) for i, m in zip(which, lists)], dtype=object)

    # The marks fill few files, but each becomes up to 56 rows.  Only a stated number of partitions stays as it is.
    tasks = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = marks.repartition(tasks, "fp").select(
        "fp",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(~m)).alias("shared"))
            for i, m in enumerate(signed)
        ])).alias("key"),
    )
    lists = postings.groupBy("key").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    flat = lists.select(verified("key.i", "fps").alias("links")).where(F.size("links") > 0)
    pairs = F.transform(F.sequence(F.lit(0), F.size("links") - 2, F.lit(2)),
                        lambda i: F.struct(F.get("links", i).alias("a"), F.get("links", i + 1).alias("b")))
    return flat.select(F.explode(pairs).alias("p")).select("p.a", "p.b").distinct()


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2,
    carry: Sequence[str] = (),
) -> DataFrame:
    """(doc_id, fingerprint, component_id, group_fingerprint), a row for each input row.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer.  ``component_id`` is the smallest id reachable over links, and
    ``group_fingerprint`` names the group itself, even if ids are missing or
    repeat in other groups.

    Null and empty texts have fingerprint zero and are linked like any other.
    A repeated row is returned as often as it comes.  A row without an id is
    linked like any other; ``component_id`` is null in groups without ids.  Columns named in ``carry`` are
    returned as well; others are ignored.
    """
    hashed = stored(with_fingerprints(docs, id_col, text_col, shingle, carry), "fingerprints")
    marks = stored(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = stored(near_fingerprints(marks, max_bits), "near-fingerprints")
    labels = component_labels(links, "a", "b").withColumnRenamed("node", "fp")
    members = stored(labels.join(marks, "fp"), "linked-fingerprints")
    lowest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(lowest, "component").select("fp", "component", "component_id")
    groups = stored(
        marks.join(linked, "fp", "left").select(
            "fp", F.coalesce("component", "fp").alias("group"), F.coalesce("component_id", "first_id").alias("component_id")
        ),
        "fingerprint-groups",
    )
    in_hex = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return hashed.join(groups, "fp").select(
        "doc_id", in_hex("fp").alias("fingerprint"), "component_id", in_hex("group").alias("group_fingerprint"), *carry
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by 3-word shingles and 2 bits at most."""
    return simhash_groups(table(spark, source_dir, "documents"), shingle=3, max_bits=2)
