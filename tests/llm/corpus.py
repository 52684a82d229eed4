"""Small corpora made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, digest string, node bigint"


def words(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(3, 8))) for _ in range(n))


def docs(spark, texts: dict, lang="en", source="s"):
    """A documents table with further columns whose names clash with those used inside the operators."""
    items = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, lang, source, None, 0, "x", 0) for i, t in items], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (4, "One"), (5, "one"), (6, "x" * 200_000), (None, "One"),
       (7, words(20_000, 7)), (8, "é ünï 漢字 😀 Σας")]
