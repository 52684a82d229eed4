"""Periodic runs in texts: stretches of words that repeat themselves at once, such as looping output.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, which no neighbouring word extends, and whose period is its
smallest.  Runs are found with a suffix automaton.  Its suffix links form a
tree in which the prefixes of a text are nodes, and the path from a prefix to
the root lists its suffixes by length.  Reading the text once more, every word
recolours the path of its prefix with its position.  The old colours on that
path tell where each suffix last ended: a suffix that ended ``d`` words ago and
is at least ``d`` words long closes a square of period ``d``.  As the suffix is
the longest one shared by both places, the square is already extended to the
left; it is reported where the next word breaks it, so each run appears once.
The tree's paths are kept as a link-cut tree, which makes recolouring a few
steps per word, however deep the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ship_package

MIN_WORDS = 24
MIN_REPEATS = 3
ROWS_AT_ONCE = 256

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(suffix link, longest length, state of each prefix) of the automaton of all parts of ``words``.

    State 1 is the root, the empty word; 0 stands for no state.
    """
    step: list[dict[int, int]] = [{}, {}]
    link, length, prefixes = [0, 0], [0, 0], []
    last = 1
    for n, word in enumerate(words, 1):
        new = len(link)
        step.append({})
        length.append(n)
        link.append(1)
        at = last
        while at and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at:
            to = step[at][word]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(link)
                step.append(step[to].copy())
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at and step[at].get(word) == to:
                    step[at][word] = copy
                    at = link[at]
        prefixes.append(new)
        last = new
    return link, length, prefixes


class ColouredPaths:
    """A rooted tree cut into paths of one colour each; every path is a splay tree ordered by depth."""

    def __init__(self, parent: list[int]):
        self.up = list(parent)  # within a splay tree its parent, at its root the tree node above the path
        self.above = [0] * len(parent)
        self.below = [0] * len(parent)
        self.colour = [-1] * len(parent)  # of a path, kept at the root of its splay tree

    def _splay(self, x: int) -> None:
        up, above, below, colour = self.up, self.above, self.below, self.colour
        while True:
            p = up[x]
            if not p or (above[p] != x and below[p] != x):
                return
            g = up[p]
            inner = g and (above[g] == p or below[g] == p)
            if not inner:
                colour[x] = colour[p]
                turns = (x,)
            else:
                turns = (p, x) if (above[g] == p) == (above[p] == x) else (x, x)
                top = up[g]
                if not top or (above[top] != g and below[top] != g):
                    colour[x] = colour[g]
            for y in turns:
                p = up[y]
                g = up[p]
                if above[p] == y:
                    above[p] = c = below[y]
                    below[y] = p
                else:
                    below[p] = c = above[y]
                    above[y] = p
                if c:
                    up[c] = p
                up[p], up[y] = y, g
                if above[g] == p:
                    above[g] = y
                elif below[g] == p:
                    below[g] = y

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Give the path from ``node`` to the root one colour; yield (deepest node, old colour) of its segments."""
        joined, at = 0, node
        while at:
            self._splay(at)
            deeper, old = self.below[at], self.colour[at]
            if deeper:
                self.colour[deeper] = old
            yield at, old
            self.below[at] = joined
            joined, at = at, self.up[at]
        self._splay(node)
        self.colour[node] = colour


def runs_of(words: list[int], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_words`` words and ``min_repeats`` periods, sorted."""
    link, length, prefixes = suffix_tree(words)
    paths = ColouredPaths(link)
    found = []
    for end, state in enumerate(prefixes):
        for node, before in paths.recolour(state, end):
            if before < 0:
                continue
            period, shared = end - before, length[node]
            if shared < (min_repeats - 1) * period or shared + period < min_words:
                continue
            if end + 1 == len(words) or words[end + 1] != words[end + 1 - period]:
                found.append((end + 1 - shared - period, shared + period, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _gram_words(min_words: int, min_repeats: int) -> int:
    """The longest word sequence of which each one inside a run surely occurs in that run again.

    A run of n words and period q holds n - k + 1 sequences of k words, and each
    has a twin q words before or after it if they number 2q or more.
    """
    short = min_words // min_repeats
    return min(min_words - 2 * short + 1, (min_repeats - 2) * (short + 1) + 1)


def _stretches(ids: np.ndarray, starts: np.ndarray, gram: int, min_words: int) -> Iterator[tuple[int, int]]:
    """Stretches (from, to) that may hold runs: those made of word sequences that their document repeats.

    ``starts`` are the borders of the documents in ``ids``.  Sequences are told
    apart by 64-bit hashes; a collision only sends a stretch to the automaton in vain.
    """
    n = len(ids) - gram + 1
    if n <= 0:
        return
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    keys = np.zeros(n, np.uint64)
    for k in range(gram):
        keys = keys * np.uint64(0xD1342543DE82EF95) + mixed[k:k + n]
    document = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    keys += document[:n] * np.uint64(0x2545F4914F6CDD1D)
    keys ^= keys >> np.uint64(32)
    inside = document[:n] == document[gram - 1:]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (again & inside).astype(np.int8), [0]))))
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - first + gram - 1 >= min_words:
            yield first, end + gram - 1


def _collapsed(words: pa.Array, starts: np.ndarray, runs: list[list[tuple[int, int, int]]]) -> pa.Array:
    """Each document's words that no run repeats, joined by spaces."""
    cover = np.zeros(len(words) + 1, np.int64)
    for first, found in zip(starts.tolist(), runs):
        for start, length, period in found:
            cover[first + start + period] += 1
            cover[first + start + length] -= 1
    kept = np.cumsum(cover[:-1]) == 0
    borders = np.concatenate(([0], np.cumsum(kept)))[starts]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), words.filter(pa.array(kept))), " ")


def with_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """(doc_id, runs, collapsed) for each input row, in one pass without a shuffle.

    ``runs`` are sorted by start, then period, and count words from 0; words are
    parted by ASCII white space.  ``collapsed`` holds the words joined by single
    spaces, without those that a run repeats after its first period.  Null,
    empty and blank texts have no runs and collapse to the empty string.
    Repeated rows and null ids are kept as they are; further columns are ignored.

    Only stretches made of word sequences that recur in the same document can
    hold a run, so the automaton reads those and ordinary prose is passed over.
    """
    if min_repeats < 3 or min_words < min_repeats:
        raise ValueError("min_repeats must be at least 3, and min_words no less")
    gram = _gram_words(min_words, min_repeats)
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(batch.column(1), "")))
                sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
                words = split.flatten()
                full = pc.not_equal(words, "")
                if not pc.all(full, min_count=0).as_py():  # blank texts split into one empty word
                    owner = np.repeat(np.arange(len(batch)), sizes)[full.to_numpy(zero_copy_only=False)]
                    sizes, words = np.bincount(owner, minlength=len(batch)), words.filter(full)
                starts = np.concatenate(([0], np.cumsum(sizes)))
                ids = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(batch))]
                for first, end in _stretches(ids, starts, gram, min_words):
                    row = int(np.searchsorted(starts, first, side="right")) - 1
                    shift = first - int(starts[row])
                    runs[row] += [(s + shift, n, p) for s, n, p in runs_of(ids[first:end].tolist(), min_words, min_repeats)]
                kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs], kind),
                     _collapsed(words, starts, runs)],
                    ["doc_id", "runs", "collapsed"],
                )

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, f"doc_id bigint, runs array<{RUN}>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length / period; ties go to the
    smallest start, then period.  Lengths and periods compare as exact products.
    """
    better = F.expr(
        "aggregate(runs, runs[0], (a, b) -> CASE WHEN b.length * a.period > a.length * b.period THEN b ELSE a END)"
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return with_runs(docs).withColumn("top", F.when(F.size("runs") > 0, better)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
