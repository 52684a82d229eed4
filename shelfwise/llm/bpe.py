"""Byte-pair encoding of whole texts with a word-end vocabulary, and decoding back to its tokens."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import table
from shelfwise.session import ship_package

CACHED_WORDS = 300_000  # a worker's memory of encoded words
NO_PAIR = 1 << 62
LONG_WORD = 256  # letters from which scanning all ranks for each merge costs more than a heap


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBPE:
    """Encoder and decoder for a vocabulary file in the ``tokenizers`` JSON format.

    Texts are brought to NFC and lower case and split by the file's pattern;
    white space is dropped.  Words end in the file's word-end mark.  The
    strings of special tokens become those tokens wherever they stand.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in chain(self.ids.items(), self.special.items())}
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = regex.compile(f"({marks})") if marks else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.letters = byte_letters()
        self.word_ids = lru_cache(CACHED_WORDS)(self._word_ids)

    def _word_ids(self, word: str) -> tuple[int, ...]:
        """Merge the adjacent parts of lowest rank, leftmost first, until no pair has a rank."""
        letters = [self.letters[b] for b in word.encode()]
        letters[-1] += self.end
        parts = [self.ids[x] for x in letters]
        if len(parts) >= LONG_WORD:
            return self._merge_long(parts)
        merges, none = self.merges, (NO_PAIR, -1)
        ranks = [merges.get(p, none)[0] for p in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) < NO_PAIR:
            i = ranks.index(low)
            parts[i] = merges[parts[i], parts[i + 1]][1]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = merges.get((parts[i - 1], parts[i]), none)[0]
            if i < len(ranks):
                ranks[i] = merges.get((parts[i], parts[i + 1]), none)[0]
        return tuple(parts)

    def _merge_long(self, parts: list[int]) -> tuple[int, ...]:
        """The same merges in the same order, found by a heap over linked parts."""
        merges, n = self.merges, len(parts)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(merges[p][0], i, p) for i, p in enumerate(zip(parts, parts[1:])) if p in merges]
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if j < 0 or (parts[i], parts[j]) != pair:
                continue  # one of the two has been merged since
            parts[i], parts[j] = merges[pair][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (pair := (parts[left], parts[right])) in merges:
                    heappush(heap, (merges[pair][0], left, pair))
        return tuple(p for p in parts if p >= 0)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for i, part in enumerate(self.marks.split(text) if self.marks else [text]):
            if i % 2:
                ids.append(self.special[part])
            elif part:
                # Lower case letter by letter: a final sigma is not told apart.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                ids.extend(chain.from_iterable(map(self.word_ids, self.words.findall(plain))))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of the ids, special ones included, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def _codec(vocabulary: str) -> WordBPE:
    return WordBPE(vocabulary)


def with_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, token_ids, decoded), a row for each input row, in one pass without a shuffle.

    The vocabulary is read where the session runs and broadcast; its size does
    not depend on the corpus.  A null or empty text, or one of white space
    only, has no ids and decodes to the empty string.  Further columns are
    ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                ids = [codec.encode(t.as_py() or "") for t in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(codec.decode, ids), pa.string())],
                    ["doc_id", "token_ids", "decoded"],
                )

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(coded, "doc_id bigint, token_ids array<int>, decoded string")


def token_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what two tokenisers must agree on, in short."""
    return with_tokens(docs, vocabulary_file).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, by the word-end vocabulary in TOKENIZER_DIR."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(table(spark, source_dir, "documents"), vocabulary_file)
