"""Personal data, page texts, archives, quality, mixing and tokens."""

from __future__ import annotations

import io
import os
import re
import zlib

import pytest
from corpus import ODD, docs, words

from shelfwise.llm import bpe, mixing, pages, privacy, quality, warc
from shelfwise.llm.storage import run_folder

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    def good(kind, m):
        digits = re.sub("[^0-9]", "", m)
        if kind == "ip":
            return all(int(p) < 256 for p in m.split("."))
        if kind == "phone":
            return 9 <= len(digits) <= 15
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return True

    return [(i, m.start(), m.end()) for i, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if good(kind, m[0])]


def test_base_spans_equal_plain_patterns(spark):
    # Addresses and numbers are made up for the test.
    texts = [t or "" for _, t in ODD] + [
        "😀 a.b@c.example, x@y.example_d@e.example @f.example g@h", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.255 1.2.3",
        "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (202) 555-0100. +12 +1234567890123456", "1" * 20_000,
        "0" * 16 + " a@b.c.d.", "a@b.c@d.e", "+++49 30 1234567890",
    ]
    rows = privacy.personal_data(docs(spark, dict(enumerate(texts)))).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in rows} == {i: plain_spans(t) if re.search("[@0-9]", t) else [] for i, t in enumerate(texts)}
    assert privacy.personal_data(docs(spark, ODD)).count() == len(ODD)
    assert privacy.personal_data(docs(spark, {})).count() == 0


def test_revealing_words_are_found_and_masked(spark):
    # "zorblatt" only ever stands beside the address; "common" stands everywhere.
    texts = {i: f"{words(5, i)} zorblatt common joe@mail.example {words(5, i + 50)}" for i in range(8)}
    texts |= {i: f"common {words(30, i)}" for i in range(100, 130)}
    rows = {r.doc_id: r for r in privacy.personal_data(docs(spark, texts)).collect()}
    for i in range(8):
        assert [texts[i][t.start:t.end] for t in rows[i].terms] == ["zorblatt"]
    assert not any(rows[i].terms for i in range(100, 130))
    clean = {r.doc_id: r.text for r in privacy.sanitised(docs(spark, texts)).collect()}
    assert clean[100] == texts[100]
    assert clean[3] == texts[3].replace("zorblatt", "").replace("joe@mail.example", "[email]")



def test_words_reveal_entities_seen_once_or_twice(spark):
    # Names and addresses are made up for the test.
    texts = {i: f"{words(40, 1)} number {i}" for i in range(50)}
    texts[100] = f"Quillfeather {words(40, 1)} {words(40, 1)} ann@mail.example"
    texts |= {i: f"Brindlemoor {words(40, 1)} call +1 202 555 0100 or {i}" for i in (200, 201)}
    texts[202] = texts[200]
    rows = {r.doc_id: r for r in privacy.personal_data(docs(spark, texts)).collect()}
    found = {i: [(texts[i][t.start:t.end], t.remove) for t in r.terms] for i, r in rows.items() if r.terms}
    assert found.pop(100) == [("Quillfeather", False)]
    assert set(found) == {200, 201, 202} and all(("Brindlemoor", False) in f for f in found.values())


def test_main_text():
    page = """<!DOCTYPE html><html><head><title>T</title><script>a("</p>")</script></head><body>
    <header>Site</header><nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div>
    <{box}><h1>Caf&eacute; {n}</h1><p>First <b>bold</b>text
    &amp; more<p>Second{n}<br>line<aside>See also</aside><form>Mail <input></form></{box}>
    <section id="comments"><p>Nice!</p></section><footer>&copy; us</footer></body></html>"""
    expected = "Café {n}\n\nFirst boldtext & more\n\nSecond{n} line"
    for box in ("article", "div"):
        made = [page.format(box=box, n=n) for n in range(4)]
        assert pages.main_texts(made) == [expected.format(n=n) for n in range(4)]
        assert pages.main_texts(made[:1]) == [expected.format(n=0)]
    assert pages.main_texts(["", "plain  text", "<p>a</p>" * 3]) == ["", "plain text", "a\n\na\n\na"]


def test_constant_blocks_are_template():
    page = "<body><div><div>All rights kept by the site</div><p>{0} one</p><p>{0} two</p></div></body>"
    assert pages.main_texts([page.format(words(9, i)) for i in range(5)])[2] == f"{words(9, 2)} one\n\n{words(9, 2)} two"



def test_text_beside_the_largest_block_is_kept():
    page = """<body><p>Our site</p><article><h1>{0}</h1><div class="lead"><p>{1}</p></div>
    <div class="body"><p>{2}</p><p>{3}</p></div></article></body>"""
    parts = [[words(n, 10 * i + n) for n in (3, 9, 60, 50)] for i in range(4)]
    assert pages.main_texts([page.format(*p) for p in parts]) == ["\n\n".join(p) for p in parts]
    listed = "<article><p>Before</p><ul><li>{0}</li><li>{0}</li></ul>after</article>".format(words(40, 1))
    assert pages.main_texts([listed]) == ["\n\n".join(["Before", words(40, 1), words(40, 1), "after"])]


def test_page_rows(spark):
    rows = [(1, "https://a.example/x", "<p>x</p>", "h"), (2, None, None, "h"), (3, "no url", "", "h"), (None, "https://a.example/", "<p>y", "h")]
    got = pages.with_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, host string"))
    assert {(r.page_id, r.text) for r in got.collect()} == {(1, "x"), (2, ""), (3, ""), (None, "y")}


def page_rows(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_archive_round_trip(spark):
    long, magic = "ü" * 60, "\x1f\x8b\x08" * 50
    rows = [(5, "https://a.example/ü?q=1", long), (3, None, long), (9, "x\r\ny", long), (4, "u", "short"), (6, "u", "short"),
            (7, "u", None), (8, "u", ""), (10, "u", magic), (11, "u", words(100_000, 1))]
    files = warc.write_archives(page_rows(spark, rows), run_folder(spark, "test-warc"))
    got = {r.page_id: r for r in warc.read_archives(files, split_bytes=1000).collect()}
    assert len(got) == len(rows) and sum(r.records for r in files.collect()) == len(rows)
    for i, url, html in rows:
        size = len((html or "").encode())
        assert (got[i].url, got[i].payload_bytes) == (url, size)
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 3) if i in (5, 9) else ("response", None))
        assert got[i].payload == (None if i in (5, 9) else (html or "").encode())
    assert warc.archived_pages(page_rows(spark, []), run_folder(spark, "test-warc")).count() == 0


@pytest.mark.parametrize("split", [1, 7, 100, 5000])
def test_every_record_has_one_owner(split):
    import pyarrow as pa

    made = [warc.record(i, "u", os.urandom(i * 37 % 900), 0, "0", None, "d") for i in range(40)]
    data = b"junk" + b"".join(made)
    ranges = [warc.records_in(pa.BufferReader(data), a, a + split) for a in range(0, len(data), split)]
    assert [r for x in ranges for r in x] == [zlib.decompress(m, 31) for m in made]


def test_records_are_found_across_reads(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(warc, "READ", 13)
    made = [warc.record(i, "u", b"x" * i, i, "0", None, "d") for i in range(20)]
    assert len(list(warc.records_in(pa.PythonFile(io.BytesIO(b"\0" * 50 + b"".join(made)), "r"), 0, 10**9))) == 20


@pytest.mark.parametrize("before", [1, 2, 3])
def test_record_at_the_end_of_a_range_and_read(monkeypatch, before):
    import pyarrow as pa

    monkeypatch.setattr(warc, "READ", 100)
    data = b"\0" * (100 - before) + warc.record(1, "u", b"x", 1, "0", None, "d")
    assert [len(list(warc.records_in(pa.BufferReader(data), a, a + 100))) for a in (0, 100)] == [1, 0]


def test_missing_records_stop_the_job(spark, monkeypatch):
    write = warc.write_archives
    monkeypatch.setattr(warc, "write_archives", lambda *a: write(*a).selectExpr("path", "bytes", "records + 1 as records"))
    with pytest.raises(ValueError, match="were read"):
        warc.archived_pages(page_rows(spark, [(1, "u", "x")]), run_folder(spark, "test-warc"))


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = "pmod(xxhash64(doc_id, 1), 2) = 0"
    scored = quality.with_quality(spark.read.parquet(f"{sf001}/documents.parquet"), labels.where(f"not {held}"))
    right = scored.join(labels.where(held), "doc_id").selectExpr("avg(int(_quality.kept = (quality = 1)))").first()[0]
    assert right > 0.97


def test_sparse_paths_shrink_toward_their_host(spark):
    rows = [("good", "big", 0.9)] * 50 + [("good", "one", 0.1)] + [("bad", "big", 0.1)] * 50 + [("bad", "one", 0.1)]
    got = {(r.host, r.path): r for r in quality.path_quality(spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    assert got["good", "one"].path_quality > 0.4 > got["bad", "one"].path_quality
    assert abs(got["good", "big"].path_quality - 0.9) < 0.05


def test_quality_of_odd_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    got = quality.with_quality(docs(spark, ODD, lang=None, source=None), none)
    assert got.where("_quality.kept").count() == len(ODD)
    assert quality.with_quality(docs(spark, {}), none).count() == 0


def test_raking_meets_all_targets(spark):
    cells = spark.createDataFrame(
        [(s, g, t, 10 + 7 * i + 3 * j + k) for i, s in enumerate("abc") for j, g in enumerate(["en", "fr"]) for k, t in enumerate("01")],
        "source string, lang string, topic string, tokens bigint",
    )
    targets = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"en": 0.6, "fr": 0.4}, "topic": {"0": 0.5, "1": 0.5}}
    frames = {k: spark.createDataFrame(list(v.items()), "value string, share double") for k, v in targets.items()}
    got = mixing.rake(cells, frames).toPandas()
    for name, shares in targets.items():
        mass = (got.tokens * got.weight).groupby(got[name]).sum() / got.tokens.sum()
        assert all(abs(mass[k] / v - 1) < 2e-3 for k, v in shares.items())


def test_mix_keeps_the_share_asked_for(spark):
    texts = {i: words(20 + i % 30, i) for i in range(1500)}
    frame = docs(spark, {k: v for k, v in texts.items() if k < 1100}).union(docs(spark, {k: v for k, v in texts.items() if k >= 1100}, "fr", "t"))
    got = mixing.mix(frame, keep=0.6).toPandas()
    assert len(got) == 1500 and abs(got.tokens[got.chosen].sum() / got.tokens.sum() - 0.6) < 0.05
    assert got.probability[got.lang == "fr"].mean() > got.probability[got.lang == "en"].mean()
    assert mixing.mix(docs(spark, ODD)).count() == len(ODD)
    assert mixing.mix(docs(spark, {})).count() == 0


def test_tokens_equal_the_tokenizers_library(spark, sf0001):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    texts = [t for _, t in ODD if t] + ["It's <|endoftext|>we'll ΟΔΟΣ İ ﬁ é a b\u0085c 12345 !!?? \x00", "<|startoftext|><|endoftext|>"]
    # Long words: runs of one letter, and letters without order.
    texts += ["a" * n for n in (255, 256, 257, 5000)] + ["".join(words(900, n).split()) for n in (1, 2)] + ["aab" * 999 + " 漢" * 300]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    rows = bpe.with_tokens(docs(spark, dict(enumerate(texts))), path).collect()
    for r in rows:
        ids = known.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == known.decode(ids, skip_special_tokens=False)
    assert [r.token_ids for r in bpe.with_tokens(docs(spark, {1: None, 2: "", 3: " \n"}), path).collect()] == [[]] * 3


def test_pipeline_stages_keep_columns(spark, sf0001):
    import corpus_pipeline

    docs_in = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs_in, sf0001)
        assert out.columns == docs_in.columns and 0 < out.count() <= docs_in.count()
    result = corpus_pipeline.run(spark, sf0001)
    assert 0 < result.count() < docs_in.count()


def test_pipeline_stages_keep_or_drop_each_row_for_itself(spark, scratch_dir):
    import corpus_pipeline

    stages = dict(corpus_pipeline.STAGES)
    texts = [(None, words(60, 1)), (None, words(60, 2)), (None, words(60, 2)), (5, words(60, 3)), (5, words(60, 3)),
             (5, words(60, 4)), (6, words(60, 4)), (7, None), (8, ""), (None, words(60, 3))]
    docs(spark, texts).repartition(3).write.parquet(f"{scratch_dir}/docs")
    docs_in = spark.read.parquet(f"{scratch_dir}/docs")
    for name in ("exact copies", "near copies"):
        out = stages[name](spark, docs_in, scratch_dir)
        assert out.columns == docs_in.columns
        assert sorted(r.text or "" for r in out.collect()) == sorted({t or "" for _, t in texts})
    drawn = {r.text for r in stages["mixing"](spark, docs_in, scratch_dir).collect()}
    assert drawn <= {t for _, t in texts}
    docs(spark, []).write.parquet(f"{scratch_dir}/none")
    for name in ("exact copies", "near copies", "mixing"):
        assert stages[name](spark, spark.read.parquet(f"{scratch_dir}/none"), scratch_dir).count() == 0
