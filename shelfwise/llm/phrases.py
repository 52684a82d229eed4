"""Collocations: the word sequences of each language that occur far more often than chance.

A phrase that occurs ``a`` times among ``n`` words, cut into a first part seen
``l`` times and a rest seen ``r`` times, scores ``1000 * a * n / (l * r)``; its
lowest cut counts.  No phrase is more frequent than its parts, so none that
starts or ends with a part seen ``f`` times scores above ``1000 * n / f``.

The search is best-first under that bound.  Phrases grow from the words of the
smallest counts, whose bounds are the highest.  Once a language has its full
number of phrases, the score of the last one tells which words can still lead
to an equal or better phrase; only those are opened next, and then the list is
settled.  Each round reads the texts twice: once for pairs, once for longer
phrases made of frequent pairs.

What the tasks must know of earlier counts is kept in tables of a fixed number
of slots, addressed by word checksums.  Words that share a slot are at worst
counted in vain, so the tables' size limits no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored, table
from shelfwise.session import ship_package

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
SLOTS = 1 << 24
FIRST_LIMIT = 16  # times the minimum count: the words opened first
UNOPENED = 255
TEXT_AT_ONCE = 4 << 20  # bytes of text that a task counts together
PHRASES_AT_ONCE = 1 << 15  # counts that a task hands over together
SPREAD = 64  # parts in which a language's phrases are ranked before they meet

COUNTS = "lang string, phrase string, words int, n bigint"


class Words:
    """The words of texts in one language, in order, with a break between any two pieces or texts."""

    def __init__(self, lang: str, texts: pa.Array):
        # No word holds a full stop, so one can stand for every break.
        marked = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\x0A-\x0D]", " . ")
        split = pc.ascii_split_whitespace(pc.binary_join_element_wise(marked, " .", ""))
        coded = split.flatten().dictionary_encode()
        self.lang, self.known = lang, coded.dictionary
        self.ids = coded.indices.to_numpy().astype(np.int64)
        self.is_word = np.array([w not in ("", ".") for w in self.known.to_pylist()], bool)

    def checksums(self) -> np.ndarray:
        """A checksum of the language and the word for each known word."""
        start = zlib.crc32(f"{self.lang}\0".encode())
        return np.array([zlib.crc32(w.encode(), start) for w in self.known.to_pylist()], np.int64)

    def counts(self) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
        """The words with their numbers, and all words together as a null phrase."""
        n = np.bincount(self.ids, minlength=len(self.known))[self.is_word]
        yield self.known.filter(pa.array(self.is_word)), 1, n
        yield pa.nulls(1, pa.string()), 0, np.array([n.sum()])

    def phrases(self, at: np.ndarray, words: int) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
        """The different phrases of so many words that start at the given places, with their numbers."""
        if len(at):
            code = self.ids[at]
            for k in range(1, words):
                code = (code if k == 1 else np.unique(code, return_inverse=True)[1]) * len(self.known) + self.ids[at + k]
            first, n = np.unique(code, return_index=True, return_counts=True)[1:]
            parts = [self.known.take(pa.array(self.ids[at[first] + k])) for k in range(words)]
            yield pc.binary_join_element_wise(*parts, " "), words, n


class Growth:
    """Which words are open since which round, and which pairs turned out frequent, by slot."""

    def __init__(self, slots: int):
        self.slots = slots
        self.opened = np.zeros(slots, np.uint8)  # 0: no frequent word, UNOPENED: frequent ones, not opened yet
        self.pairs = np.zeros(slots, bool)

    def _since(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """By place: the word's checksum, and the round since which it is open; 0 for rare words and breaks."""
        sums = words.checksums()
        since = np.where(words.is_word, self.opened[sums % self.slots], 0)
        return sums[words.ids], since[words.ids]

    def new_pairs(self, words: Words, turn: int) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
        """Pairs of frequent words of which one is open since this round and none for longer."""
        _, since = self._since(words)
        yield from words.phrases(np.flatnonzero(np.minimum(since[:-1], since[1:]) == turn), 2)

    def new_phrases(self, words: Words, turn: int, most: int) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
        """Longer phrases whose first or last word is open since this round, if no pair in them is known to be rare."""
        sums, since = self._since(words)
        a, b = since[:-1], since[1:]
        fine = (np.minimum(a, b) > 0) & (self.pairs[pair_slot(sums[:-1], sums[1:], self.slots)] | (np.minimum(a, b) > turn))
        chain = fine
        for size in range(3, most + 1):
            chain = chain[:-1] & fine[size - 2:]
            ends = np.minimum(since[:len(chain)], since[size - 1:])
            yield from words.phrases(np.flatnonzero(chain & (ends == turn)), size)


def pair_slot(first, second, slots: int):
    """The slot of a pair of words, from their checksums; takes arrays as well as columns."""
    return (first * 31 + second) % slots


def in_parts(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts have about ``size`` bytes, so that memory depends neither on rows nor on long texts."""
    part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // size
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)


def count_rows(lang: str, phrases: pa.Array, words: int, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The counts as rows of ``COUNTS``, in batches of a bounded size: whoever reads them holds a batch at a time."""
    for at in range(0, len(phrases), PHRASES_AT_ONCE):
        some = phrases.slice(at, PHRASES_AT_ONCE)
        size = len(some)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, size), some, pa.repeat(pa.scalar(words, pa.int32()), size), pa.array(n[at:at + size], pa.int64())],
            ["lang", "phrase", "words", "n"],
        )


def count_in_texts(
    docs: DataFrame, found: Callable[[Words], Iterator[tuple[pa.Array, int, np.ndarray]]]
) -> DataFrame:
    """(lang, phrase, words, n): what ``found`` reports of all texts, summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in in_parts(whole, TEXT_AT_ONCE):
                for lang in batch.column(0).unique().to_pylist():
                    texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                    for phrases, words, n in found(Words(lang, texts)):
                        yield from count_rows(lang, phrases, words, n)

    return docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def _checksum(word: Column) -> Column:
    return F.crc32(F.concat("lang", F.lit("\0"), word).cast("binary"))


def _slots(rows: DataFrame, slot: Column) -> np.ndarray:
    """The different slots in use: no more than the tables have."""
    return rows.select(slot.cast("int").alias("slot")).distinct().toArrow().column(0).to_numpy()


def scored(known: DataFrame, limits: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of phrases that stand in no longer phrase equally often.

    ``known`` holds the counts of words and phrases, ``limits`` each language's
    number of words and the count up to which its words are open.  Only phrases
    that start and end with open words are scored: all that their scores depend on is counted.
    """
    parts = F.split("phrase", " ")
    longer = known.where("words > 1").withColumn("parts", parts)
    cut = longer.select(
        "lang", "phrase", F.col("n").alias("a"), "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    ).select(
        "lang", "phrase", "a", "k", F.array_join(F.expr("slice(parts, 1, k)"), " ").alias("first"),
        F.array_join(F.expr("slice(parts, k + 1, size(parts))"), " ").alias("rest"),
    )
    exact = "CAST({} AS DECIMAL(17, 0))".format
    score = F.expr(f"(1000BD * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    lowest = (
        cut.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(F.broadcast(limits), "lang")
        .groupBy("lang", "phrase", "a", "n", "open_to")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.max(F.greatest("l", "r")).alias("most"))
        .where("most <= open_to")
    )
    within = longer.where("words > 2").select(
        "lang", "n", F.explode(F.array(
            F.array_join(F.expr("slice(parts, 2, size(parts))"), " "), F.array_join(F.expr("slice(parts, 1, size(parts) - 1)"), " ")
        )).alias("phrase"),
    ).groupBy("lang", "phrase").agg(F.max("n").alias("in_longer"))
    return lowest.join(within, ["lang", "phrase"], "left").where("in_longer IS NULL OR in_longer < a").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def best_phrases(phrases: DataFrame, top: int) -> DataFrame:
    """Each language's first ``top`` phrases by score, count and spelling, with their rank."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    first = phrases.withColumn("_part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))
    ).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    return first.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, most_words: int = MAX_WORDS, top: int = TOP,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of each language, from rank 1.

    Texts are lower-cased (A-Z) and split into pieces at ``. , ; : ! ?`` and line
    ends, pieces into words at spaces and tabs.  Phrases have 2 to
    ``most_words`` words of one piece and occur ``min_count`` times or more.
    Those that stand in a longer phrase every time are left out.  Ties go to the
    more frequent phrase, then by spelling.  A null text has no words, a null
    language is ``und``; repeated rows count again and further columns are
    ignored.  One row for each language passes through the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    known = stored(count_in_texts(texts, Words.counts).where((F.col("n") >= min_count) | F.col("phrase").isNull()), "words")
    total = {r.lang: r.n for r in known.where("phrase IS NULL").collect()}
    known = known.where("phrase IS NOT NULL")
    growth = Growth(SLOTS)
    growth.opened[_slots(known, _checksum(F.col("phrase")) % growth.slots)] = UNOPENED

    everything = max(total.values(), default=0)
    few = known.groupBy("lang").agg(F.count_if(F.col("n") <= FIRST_LIMIT * min_count).alias("words"))
    wanted = {r.lang: FIRST_LIMIT * min_count if r.words >= 4 * top else everything for r in few.collect()}
    open_to: dict[str, int] = {}
    turn, result = 0, None
    while wanted or result is None:
        turn += 1
        open_to |= wanted
        limits = spark.createDataFrame(
            [(lang, total[lang], limit) for lang, limit in open_to.items()], "lang string, n bigint, open_to bigint"
        )
        newly = known.where("words = 1").join(F.broadcast(limits.drop("n")), "lang").where("n <= open_to")
        slots = _slots(newly, _checksum(F.col("phrase")) % growth.slots)
        growth.opened[slots[growth.opened[slots] == UNOPENED]] = turn
        unsettled = texts.where(F.col("lang").isin(list(wanted)))
        for step in ("pairs", "phrases"):
            shared, now = spark.sparkContext.broadcast(growth), turn  # of a fixed size

            def found(words, step=step, shared=shared, now=now):
                growth = shared.value
                return growth.new_pairs(words, now) if step == "pairs" else growth.new_phrases(words, now, most_words)

            new = stored(count_in_texts(unsettled, found).where(F.col("n") >= min_count), step)
            known = known.unionByName(new)
            if step == "pairs":
                first, second = (_checksum(F.split("phrase", " ")[k]) for k in (0, 1))
                growth.pairs[_slots(new, pair_slot(first, second, growth.slots))] = True
        result = stored(best_phrases(scored(known, limits), top), "best-phrases")
        last = {r.lang: r.score for r in result.where(F.col("rank") == top).collect()}
        # Words more frequent than this can't lead to a phrase as good as the last one listed.
        need = {lang: 1000 * total[lang] // last[lang] if last.get(lang) else everything for lang in wanted}
        wanted = {lang: limit for lang, limit in need.items() if limit > open_to[lang]}
    return result


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language in the documents."""
    return collocations(table(spark, source_dir, "documents"))
