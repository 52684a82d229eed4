"""Main text of web pages, by a wrapper learned from pages of the same host."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import table
from shelfwise.session import ship_package

ALIGNED_PAGES = 64  # pages of a host that are aligned at a time
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
CELLS = {"td", "th"}
# Elements that never hold main text.
ASIDE = set(
    "aside audio button canvas dialog footer form head iframe math menu nav noscript object script select style svg "
    "template textarea title video".split()
)
# Words in class, id or role that mark a block as something other than main text.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices pager pagination popup promo related respond search share sharing sidebar skip social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# An open element of the first kind ends where one of the second kind starts, within the third.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
}
CONTAINERS = {"article", "body", "center", "div", "html", "main", "section", "td", "li", "blockquote", "header"}


class Node:
    """A block element: its tag, its texts and blocks in order, and whether it stands beside the main text."""

    __slots__ = ("tag", "parts", "aside", "key")

    def __init__(self, tag: str, key: str = "", aside: bool = False):
        self.tag, self.key, self.aside, self.parts = tag, key or tag, aside, []

    def slots(self) -> list[list[Node]]:
        """Child blocks; a run of siblings of one kind, such as paragraphs, is one slot."""
        inner = (p for p in self.parts if isinstance(p, Node) and not p.aside)
        return [list(run) for _, run in groupby(inner, key=lambda n: n.key)]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.open[-1].parts.append(" " if tag != "wbr" else "")
            if tag == "hr":
                self.open[-1].parts.append(Node(tag))
            return
        if tag in CELLS:
            self.open[-1].parts.append(" ")
        if tag not in BLOCKS and tag not in ASIDE:
            return
        if tag in BLOCKS:
            self._end({"p"}, CONTAINERS)
        if tag in IMPLIED_END:
            self._end(*IMPLIED_END[tag])
        names = {k: v for k, v in attrs if k in ("class", "id", "role") and v}
        said = set(re.split(r"[^a-z]+", " ".join(names.values()).lower())) if names else set()
        above = self.open[-1]
        inside = any(n.tag in ("article", "main") for n in self.open)
        aside = tag in ASIDE or tag == "header" and not inside
        aside |= tag not in ("html", "body", "article", "main") and bool(said & ASIDE_NAMES)
        aside |= any(k == "hidden" for k, _ in attrs)
        node = Node(tag, f"{tag}.{names.get('class', '').lower()}", above.aside or aside)
        above.parts.append(node)
        self.open.append(node)

    def _end(self, tags, within):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within or self.open[i].tag in ASIDE:
                return

    def handle_endtag(self, tag):
        if tag in CELLS:
            self.open[-1].parts.append(" ")
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def blocks(node: Node, template: frozenset[int] = frozenset()) -> list[str]:
    """Texts of the blocks under a node in page order, white space made single; aside and template nodes are left out."""
    found, line, todo = [], [], [iter(node.parts)]

    def flush():
        if text := " ".join("".join(line).split()):
            found.append(text)
        line.clear()

    while todo:
        part = next(todo[-1], None)
        if part is None:
            todo.pop()
            flush()
        elif isinstance(part, str):
            line.append(part)
        elif part.aside:
            if part.tag in BLOCKS:
                flush()
        else:
            flush()
            if id(part) not in template:
                todo.append(iter(part.parts))
    return found


def match(a: Node, b: Node) -> tuple[int, list[tuple[list[Node], list[Node]]]]:
    """Simple tree matching: the most nodes that two trees share in order, and the slots so aligned."""
    if a.key != b.key:
        return 0, []
    left, right = a.slots(), b.slots()
    if not left or not right:
        return 1, []
    cells = {}
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left, 1):
        for j, y in enumerate(right, 1):
            size, inner = match(x[0], y[0]) if len(x) == len(y) == 1 else (int(x[0].key == y[0].key), [])
            cells[i, j] = size, inner
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + size)
    pairs, i, j = [], len(left), len(right)
    while i and j:
        size, inner = cells[i, j]
        if size and best[i][j] == best[i - 1][j - 1] + size:
            pairs += [(left[i - 1], right[j - 1]), *inner]
            i, j = i - 1, j - 1
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return best[-1][-1] + 1, pairs


def main_region(node: Node, template: frozenset[int]) -> Node:
    """The innermost block that holds all text outside the template; blocks of plain text are not entered."""
    while True:
        rest = [
            p for p in node.parts
            if (p.strip() if isinstance(p, str) else not p.aside and id(p) not in template and blocks(p, template))
        ]
        if len(rest) != 1 or isinstance(rest[0], str) or not rest[0].slots():
            return node
        node = rest[0]


def main_texts(pages: list[str]) -> list[str]:
    """Main text of pages of one host.

    All pages are aligned with the first.  Slots whose text is the same on
    every page are the template; the others hold content.  From the top, the
    main region of a page moves down as long as only template and aside blocks
    are left beside it.  Constant blocks in it are dropped, except headings and
    paragraphs, which an article may repeat.
    """
    trees = [parse(p) for p in pages]
    first = trees[0]
    text = lambda slot: "\n".join(t for n in slot for t in blocks(n))
    seen: dict[int, list[str]] = {}
    places: list[dict[int, list[Node]]] = []
    for tree in trees:
        pairs = match(first, tree)[1]
        places.append({id(a[0]): b for a, b in pairs})
        for a, b in pairs:
            seen.setdefault(id(a[0]), []).append(text(b))
    distinct = len({text([t]) for t in trees})
    constant = {k for k, texts in seen.items() if distinct > 2 and len(texts) == len(trees) and len(set(texts)) == 1}
    results = []
    for tree, place in zip(trees, places):
        template = [n for k in constant for n in place.get(k, [])]
        region = main_region(tree, frozenset(map(id, template)))
        drop = frozenset(id(n) for n in template if not re.fullmatch(r"h\d|p", n.tag))
        results.append("\n\n".join(blocks(region, drop)))
    return results


def with_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for (page_id, url, html), a row for each input row.

    Pages are brought together by host in one shuffle.  Large hosts are split
    over tasks, and a task aligns ``ALIGNED_PAGES`` pages of a host at a time,
    so a host with a third of all pages is no bottleneck.

    A null or empty page has the empty text.  Pages without a host, or alone on
    theirs, are judged by their own structure.  Repeated rows are kept.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(
        F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)),
                   F.lit("")).alias("host"),
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for _, run in groupby(batch.column(0).to_pylist()):
                end = at + sum(1 for _ in run)
                while at < end:
                    part = batch.slice(at, min(ALIGNED_PAGES, end - at))
                    texts = main_texts(part.column(3).to_pylist())
                    yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), pa.array(texts, pa.string())],
                                                     ["page_id", "url", "text"])
                    at += len(part)

    together = rows.hint("rebalance", "host").sortWithinPartitions("host", "page_id")
    return together.mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return with_main_text(table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
