"""Mixing a corpus to target shares of sources, languages and topics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from shelfwise.llm.storage import stored, table
from shelfwise.session import ship_package

DIMENSIONS = ("source", "lang", "topic")
RELAX = 1.3  # power of each scaling factor while raking; above 1 it takes about half the sweeps


def with_vocabulary(docs: DataFrame, id_col: str, text_col: str, topics: int, carry: Sequence[str] = ()) -> DataFrame:
    """(tokens, uses, doc_id, source, lang, lot, *carry): word count, and words used from each of ``topics`` vocabulary groups.

    A word's group follows from its hash, in any language.  ``lot`` is what a
    document is drawn by: its id, or the hash of its text if it has none.
    """
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = []
            for text in batch.column(0).cast(pa.large_binary()):
                group = [0] * topics
                for word, n in Counter((text.as_py() or b"").lower().split()).items():
                    group[xxhash.xxh32_intdigest(word) % topics] += n
                uses.append(group)
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(sum, uses), pa.int64()), pa.array(uses, pa.list_(pa.int64())), *batch.columns[1:]],
                ["tokens", "uses", *batch.schema.names[1:]],
            )

    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    doc_id, text = F.col(id_col).cast("bigint"), F.col(text_col).cast("string")
    kept = [doc_id.alias("doc_id"), named("source"), named("lang"), F.coalesce(doc_id, F.xxhash64(text)).alias("lot"), *carry]
    made = [StructField("tokens", LongType()), StructField("uses", ArrayType(LongType()))]
    return docs.select(text.alias("text"), *kept).mapInArrow(counted, StructType([*made, *docs.select(*kept).schema]))


def with_topics(counted: DataFrame, topics: int) -> DataFrame:
    """Adds ``topic``: the vocabulary group a document uses most, compared with the whole corpus; 0 without words."""
    whole = counted.agg(*(F.sum(F.get("uses", F.lit(i))).alias(str(i)) for i in range(topics))).first()
    rates = F.array(*(F.get("uses", F.lit(i)) / F.lit(float(n or 1)) for i, n in enumerate(whole)))
    return counted.withColumn("topic", (F.array_position(rates, F.array_max(rates)) - 1).cast("string")).drop("uses")


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """(value, share): present token shares raised to ``power`` and scaled to 1; below 1 small values gain."""
    sums = stored(cells.groupBy(F.col(dimension).alias("value"))
                  .agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share")), f"{dimension}-targets")
    total = sums.agg(F.sum("share")).first()[0]
    return sums.withColumn("share", F.col("share") / F.lit(total or 1.0))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3) -> DataFrame:
    """Adds ``weight`` to (source, lang, topic, tokens), so that weighted tokens meet every target share.

    Iterative proportional fitting: for each dimension in turn, weights are
    scaled by target over present share.  It ends when no share is off by more
    than ``tolerance`` of its target, or, if the targets contradict each other,
    when the greatest error no longer falls.  After the first sweep the factors
    are raised to ``RELAX``; should the error not fall then, plain factors
    finish the work.  Values without a target get weight 0.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    cells, before = cells.withColumn("weight", F.lit(1.0)), float("inf")
    power, relaxed = 1.0, RELAX
    while total:
        for name, target in targets.items():
            mass = cells.groupBy(F.col(name).alias("value")).agg(F.sum(F.col("tokens") * F.col("weight")).alias("mass"))
            scale = mass.join(target, "value", "left").select(
                F.col("value").alias(name),
                F.when(F.col("mass") > 0, F.coalesce("share", F.lit(0.0)) * total / F.col("mass")).otherwise(0.0)
                .alias(f"{name}_scale"),
            )
            cells = stored(
                cells.drop(f"{name}_scale").join(scale, name)
                .withColumn("weight", F.col("weight") * F.pow(f"{name}_scale", F.lit(power))), "cells",
            )
        scales = F.array(*(F.when(F.col(f"{name}_scale") > 0, F.abs(F.col(f"{name}_scale") - 1)) for name in targets))
        off = cells.agg(F.max(F.array_max(scales))).first()[0] or 0.0
        if off <= tolerance:
            break
        if off >= 0.99 * before:
            if power == 1.0:
                break
            relaxed = 1.0
        power, before = relaxed, off
    return cells.drop(*(f"{name}_scale" for name in targets))


def sampling_rate(cells: DataFrame, keep: float) -> float:
    """The factor c for which drawing each document with probability min(1, c x weight) keeps that share of tokens."""
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    rate = 0.0
    while total:
        full = F.col("weight") * rate >= 1
        sure, rest = cells.agg(
            F.coalesce(F.sum(F.when(full, F.col("tokens"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("tokens") * F.col("weight"))), F.lit(0.0)),
        ).first()
        better = (keep * total - float(sure)) / rest if rest > 0 else rate
        if better <= rate * (1 + 1e-9):
            break
        rate = better
    return rate


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: float = 0.7, power: float = 0.8,
    topics: int = 8, seed: int = 17, carry: Sequence[str] = (),
) -> DataFrame:
    """(doc_id, source, lang, topic, tokens, weight, probability, chosen), a row for each input row.

    Token weights are raked to target shares of source, language and topic, by
    default the present shares raised to ``power``.  Documents are then drawn
    with calibrated probabilities, so that ``keep`` of all tokens are expected
    to stay.  No document is drawn twice, so values that would need more than
    all of their documents stay below their target.

    The draw follows from a hash of id and seed, or of text and seed for rows
    without an id: repeated rows are chosen together, and a task that runs again
    decides alike.  Null and empty texts
    have no tokens and topic 0; null and empty sources or languages count as
    one value.  Columns named in ``carry`` are returned as well.
    """
    rows = stored(with_topics(stored(with_vocabulary(docs, id_col, text_col, topics, carry), "vocabulary-use"), topics),
                  "token-counts")
    cells = stored(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    weights = rake(cells, {d: tempered_targets(cells, d, power) for d in DIMENSIONS})
    rate = sampling_rate(weights, keep)
    draw = F.pmod(F.xxhash64("lot", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (
        rows.join(weights.drop("tokens"), list(DIMENSIONS))
        .withColumn("probability", F.least(F.lit(1.0), F.col("weight") * F.lit(rate)))
        .select("doc_id", *DIMENSIONS, "tokens", "weight", "probability", (draw < F.col("probability")).alias("chosen"),
                *carry)
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weights, probabilities and the draw for every document."""
    return mix(table(spark, source_dir, "documents"))
