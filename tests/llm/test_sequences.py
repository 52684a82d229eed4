"""Periodic runs, packing into sequences and collocations, each against a plain version."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from corpus import ODD, docs, words
from tokenizers import Tokenizer

from shelfwise.llm import packing, phrases, runs


def plain_runs(w: list, min_words=24, min_repeats=3) -> list[tuple[int, int, int]]:
    """Every period is tried at every place."""
    found = []
    for period in range(1, len(w) // min_repeats + 1):
        i = 0
        while i + period < len(w):
            start = i
            while i + period < len(w) and w[i] == w[i + period]:
                i += 1
            length = i - start + period
            part = w[start:start + length]
            if length >= max(min_words, min_repeats * period) and not any(part[:-q] == part[q:] for q in range(1, period)):
                found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_words(seed: int) -> list[int]:
    pick = random.Random(seed)
    out: list[int] = []
    while len(out) < pick.choice([30, 90, 200]):
        block = [pick.randrange(3) for _ in range(pick.randint(1, 12))]
        out += (block * pick.randint(1, 6))[:pick.randint(5, 70)] + [pick.randrange(5) for _ in range(pick.randint(0, 9))]
    return out


def test_runs_equal_trying_every_period():
    for seed in range(400):
        w = looping_words(seed)
        assert runs.runs_of(w) == plain_runs(w)
        assert runs.runs_of(w, 10, 4) == plain_runs(w, 10, 4)


def test_runs_of_documents(spark):
    texts = [t for _, t in ODD] + [" ".join(f"w{x}" for x in looping_words(seed)) for seed in range(60)]
    texts += ["\x0b".join(["again"] * 30), "no\xa0split " * 40, " ".join(str(i % 700) for i in range(20_000))]
    got = {r.doc_id: r for r in runs.with_runs(docs(spark, dict(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(w) < 3000:
            assert [tuple(r) for r in got[i].runs] == plain_runs(w)
        again = {k for s, n, p in got[i].runs for k in range(s + p, s + n)}
        assert got[i].collapsed == " ".join(x for k, x in enumerate(w) if k not in again)
    assert [tuple(r) for r in got[len(texts) - 1].runs] == [(0, 20_000, 700)]
    assert runs.with_runs(docs(spark, ODD)).count() == len(ODD)
    assert runs.run_digests(docs(spark, {})).count() == 0


def test_the_most_repetitive_run_is_reported(spark):
    short, long = "a b " * 15, "c d e " * 10  # 30 / 2 beats 30 / 3
    row = runs.run_digests(docs(spark, {1: f"{long}x {short}y {short}", 2: None})).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 31, 30, 2, 15_000)
    assert (row[1].n_runs, row[1].start, row[1].exponent_milli) == (0, None, None)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids(spark, vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    texts = [t for _, t in ODD] + [
        "It's NATO's. don't, 'quoted.' (a.b);c x.'s 12.5% »Ende«. Σας", "a<|endoftext|>b <|EndOfText|> c.<|endoftext|>.d",
        "é. ö, Å! İstanbul ŞIŞ ﬁn … a b\x1cc", words(3000, 1) + ". " + words(3000, 2),
    ]
    got = packing.token_pieces(docs(spark, dict(enumerate(texts))), vocabulary, capacity=50).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        own = [r for r in got if r.doc_id == i]
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [(r.piece, r.start, r.length) for r in own] == [
            (k, 50 * k, min(50, len(ids) - 50 * k)) for k in range(-(-len(ids) // 50))
        ]


def test_new_plain_words_are_encoded_together(vocabulary, monkeypatch):
    with open(vocabulary, encoding="utf-8") as f:
        codec = packing.WordIds(f.read())
    plain, given = codec.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    codec.tokenizer = Counting()
    monkeypatch.setattr(packing, "KNOWN_WORDS", 400)  # so that words are forgotten in between
    for seed in range(3):
        texts = [words(300, seed), "x1 naïve don't", None, words(300, seed + 1)]
        ids, borders = codec.encode(pa.array([t or "" for t in texts]))
        assert [ids[a:b].tolist() for a, b in pairwise(borders)] == [
            plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(given) <= 3 * 8


def check_places(rows, capacity):
    """Every sequence is filled from 0 on without gaps or overlaps; returns how many there are."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.offset + r.length))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and parts[-1][1] <= capacity
        assert all(a[1] == b[0] for a, b in pairwise(parts))
    return len(sequences)


def test_packing_is_whole_and_tight(spark, monkeypatch):
    pick = random.Random(5)
    lengths = [min(2048, int(pick.lognormvariate(6, 1.3)) + 1) for _ in range(6000)]
    rows = spark.createDataFrame([(i, n, "kept") for i, n in enumerate(lengths)], "doc_id bigint, length bigint, offset string")
    got = packing.pack(rows).collect()
    assert Counter(r.length for r in got) == Counter(lengths)
    least = -(-sum(lengths) // 2048)
    assert check_places(got, 2048) <= least + 5
    monkeypatch.setattr(packing, "PIECES_TOGETHER", 1500)
    assert check_places(packing.pack(rows).collect(), 2048) <= 1.02 * least


def test_packing_odd_lengths(spark):
    rows = spark.createDataFrame([(None, None), (1, 0), (1, 11), (1, 10), (1, 10), (2, 6), (2, 6), (None, 4)], "doc_id bigint, length bigint")
    got = packing.pack(rows, 10).collect()
    assert sum(r.sequence_id is None and r.offset is None for r in got) == 3
    assert check_places([r for r in got if r.sequence_id is not None], 10) == 4
    assert packing.pack(rows.limit(0)).count() == 0


def plain_collocations(rows, min_count, top, most=5):
    """All phrases are counted and compared."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts[lang].update(tuple(w[i:i + m]) for m in range(1, most + 1) for i in range(len(w) - m + 1))
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if a >= min_count and len(p) > 1}
        within = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= frequent[p[i:j]]
        }
        best = []
        for p, a in frequent.items():
            if p not in within:
                cut = min((1000 * a * total[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                best.append((-cut[0], -a, " ".join(p).encode(), c[p[:cut[1]]], c[p[cut[1]:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("min_count", "top"), [(5, 10), (5, 60), (20, 1000)])
def test_collocations_equal_counting_everything(spark, monkeypatch, min_count, top):
    monkeypatch.setattr(phrases, "FIRST_LIMIT", 2)  # so that the search takes several rounds
    pick = random.Random(3)
    vocabulary = words(300, 9).split()
    weights = [1 / (i + 1) for i in range(300)]
    fixed = [" ".join(pick.sample(vocabulary, k)) for k in (2, 3, 4, 5, 6) for _ in range(4)]
    rows = [(None, "en"), ("", None), (" \t\n", "en"), ("x" * 100_000, "en")]
    for i in range(300):
        said = [pick.choice(fixed) if pick.random() < 0.2 else pick.choices(vocabulary, weights)[0] + pick.choice(["", "", "", ".", ",\t", "\n"])
                for _ in range(60)]
        rows.append((" ".join(said).capitalize(), ["en", "de", None][i % 3]))
    frame = spark.createDataFrame([(t, lang, 0, "x") for t, lang in rows], "text string, lang string, n int, phrase string")
    got = phrases.collocations(frame, min_count=min_count, top=top)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, min_count, top)


def test_collocations_share_slots_without_harm(spark, monkeypatch):
    rows = [(f"{words(3, i % 5)} {words(2, i % 7)}", "en") for i in range(200)]
    monkeypatch.setattr(phrases, "SLOTS", 8)
    got = phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), min_count=10, top=20)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10, 20)
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_phrase_counting_holds_a_bounded_amount_of_text_and_counts():
    texts = ["a" * size for size in (0, 10, 500, 1, 1, 1, 90, 0)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    parts = [part.column(1).to_pylist() for part in phrases.in_parts(batch, 100)]
    assert sum(parts, []) == texts
    assert all(len("".join(part[1:])) <= 100 for part in parts)
    assert sum(len(part) for part in phrases.in_parts(batch.slice(0, 0), 100)) == 0

    n = phrases.PHRASES_AT_ONCE * 2 + 1
    rows = list(phrases.count_rows("en", pa.array(map(str, range(n))), 1, np.arange(n)))
    assert max(map(len, rows)) <= phrases.PHRASES_AT_ONCE
    assert [(r["phrase"], r["n"]) for b in rows for r in b.to_pylist()] == [(str(i), i) for i in range(n)]
