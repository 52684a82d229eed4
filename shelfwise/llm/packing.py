"""Packing token sequences of documents into training sequences of a fixed capacity.

Pieces are placed by the sum-of-squares rule: a piece goes where the squared
numbers of open sequences with the same free space, summed over all amounts of
free space, become smallest.  This keeps every amount of free space in stock,
so that later pieces find one that they fill exactly.  As many sequences as the
tokens need at least are open from the start, and long pieces come first; the
short ones then fill what is left.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shelfwise.llm.storage import stored, table
from shelfwise.session import ship_package

CAPACITY = 2048
CLOSING_ID = 0
PIECES_TOGETHER = 1 << 15  # packed by one task; each such group wastes a sequence or two at most
ROWS_AT_ONCE = 512
KNOWN_WORDS = 1_000_000  # a worker's memory of encoded words

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class WordIds:
    """Token ids of whole texts, from a ``tokenizers`` vocabulary that drops white space.

    In such vocabularies no token reaches across white space, or from a letter
    into a full stop or comma.  So texts are cut there, and each different word
    is encoded once.  If the vocabulary marks the ends of words, new words of
    plain letters are encoded as one text and told apart by these marks.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        tokens = self.tokenizer.get_vocab()
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(tokens.values(), default=0) + 1, bool)
        if mark:
            self.ends_word[[i for token, i in tokens.items() if token.endswith(mark)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # word to number; the ids of word i are pool[borders[i]:borders[i + 1]]
        self.pool, self.borders = np.empty(1 << 16, np.uint32), np.zeros(KNOWN_WORDS + 1, np.int64)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, where each word ends)."""
        each = [found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = np.cumsum(np.fromiter(map(len, each), np.int64, len(each)))
        return np.fromiter(chain.from_iterable(each), np.uint32, ends[-1] if len(each) else 0), ends

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w.isascii() and w.isalpha()]
        ids, _ = self._encoded([" ".join(plain)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(plain):
            self._add(plain, ids, ends)
            words = [w for w in words if not (w.isascii() and w.isalpha())]
        self._add(words, *self._encoded(words))

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        at = len(self.known)
        start = self.borders[at]
        if start + len(ids) > len(self.pool):
            self.pool = np.concatenate((self.pool[:start], np.empty(start + 2 * len(ids), np.uint32)))
        self.pool[start:start + len(ids)] = ids
        self.borders[at + 1:at + 1 + len(words)] = start + ends
        self.known.update(zip(words, range(at, at + len(words))))

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The number of each of several different words."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self._forget()
            new = words
            if len(new) > KNOWN_WORDS:
                self.borders = np.zeros(len(new) + 1, np.int64)
        if new:
            self._learn(new)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, borders): the ids of text i are ids[borders[i]:borders[i + 1]]."""
        # Marks such as <|endoftext|> are told apart by case, so texts that may hold one keep theirs.
        plain = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        plain = pc.replace_substring_regex(plain, r"([A-Za-z0-9À-ÖØ-öø-ɏ])([.,;:!?])", r"\1 \2")
        split = pc.ascii_split_whitespace(plain)
        words = split.flatten().dictionary_encode()
        order = self._numbers(words.dictionary.to_pylist())[words.indices.to_numpy()]
        firsts, sizes = self.borders[order], self.borders[order + 1] - self.borders[order]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(firsts - ends[:-1], sizes) + np.arange(ends[-1])
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        return self.pool[at], ends[np.concatenate(([0], np.cumsum(counts)))]


@lru_cache(1)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def token_pieces(
    docs: DataFrame, vocabulary_file: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, piece, start, length, ids): every text's token ids and a closing id, cut into pieces of ``capacity``.

    Only the last piece of a document may be shorter.  ``ids`` are unsigned
    32-bit numbers, little-endian.  A null, empty or blank text has the closing
    id alone.  Null ids and repeated rows are kept; further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())  # its size does not depend on the corpus

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _word_ids(vocabulary.value)
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids, borders = codec.encode(pc.fill_null(batch.column(1), ""))
                tokens = np.diff(borders) + 1
                pieces = -(-tokens // capacity)
                row = np.repeat(np.arange(len(batch)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(tokens[row] - start, capacity)
                closed = np.insert(ids, borders[1:], CLOSING_ID).astype("<u4").tobytes()
                ends = 4 * np.concatenate(([0], np.cumsum(length)))
                parts = [closed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array(parts, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECES)


class OpenSequences:
    """Open sequences of one capacity, counted by free space."""

    def __init__(self, capacity: int, tokens: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, np.int64)
        self.count[capacity] = -(-tokens // capacity)
        self.with_space: dict[int, list[int]] = defaultdict(list)
        self.begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece."""
        before, after = self.count[length:], self.count[:self.capacity - length + 1]
        # What the sum of squares gains when a sequence moves from one amount of space to another.
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        if before[0]:
            change[0] = 1 - 2 * before[0]  # filled: it leaves the sum
        left = int(change.argmin())
        if not before[left]:  # it fits nowhere: open one more
            left = self.capacity - length
            before[left] += 1
        space = left + length
        self.count[space] -= 1
        if space == self.capacity:
            sequence, self.begun = self.begun, self.begun + 1
        else:
            sequence = self.with_space[space].pop()
        if left:
            self.count[left] += 1
            self.with_space[left].append(sequence)
        return sequence, self.capacity - space


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each is placed, by its column ``length``.

    A sequence holds ``capacity`` tokens at most, from offset 0 on without gaps.
    Pieces are dealt into groups of a fixed size, each packed by one task that
    reads its pieces from the longest to the shortest.  All columns are carried
    along, so leave out those that are not needed; columns named sequence_id
    and offset are replaced.  Lengths that are null, below 1 or over the
    capacity fit nowhere: both columns are null.
    """
    ship_package(pieces.sparkSession)
    rows = stored(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-rows.count() // PIECES_TOGETHER))
    fits = F.col("length").between(1, capacity)
    dealt = (
        rows.withColumn("_group", F.col("_row") % groups)
        .repartition(groups, "_group")
        .withColumn("_tokens", F.sum(F.when(fits, F.col("length"))).over(Window.partitionBy("_group")))
        .sortWithinPartitions("_group", F.col("length").desc(), "_row")
    )
    kept = [f for f in rows.schema if f.name != "_row"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, open_sequences = None, None
        for batch in batches:
            sequences, offsets = [], []
            for g, tokens, length in zip(*(batch.column(c).to_pylist() for c in ("_group", "_tokens", "length"))):
                if g != group:
                    group, open_sequences = g, OpenSequences(capacity, tokens or 0)
                fit = length is not None and 1 <= length <= capacity
                sequence, offset = open_sequences.place(length) if fit else (None, None)
                sequences.append(sequence if sequence is None else (g << 32) + sequence)
                offsets.append(offset)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                [*(f.name for f in kept), "sequence_id", "offset"],
            )

    placed = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return dealt.mapInArrow(place, T.StructType([*kept, *placed]))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with a checksum of their ids and their places, by the vocabulary in TOKENIZER_DIR."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(table(spark, source_dir, "documents"), vocabulary_file)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
