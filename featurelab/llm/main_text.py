"""Main text of web pages, told from each site's template by comparing its pages.

The outlines of the pages of one host are aligned by simple tree matching and merged into one, the host's
wrapper. An element with the same text on all pages is part of the template, one whose text varies is a
slot for content. Wrappers merge like pages do, so that each task sums up its own pages first
and no task needs all pages of a large host.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.contamination import LOWER, UPPER
from featurelab.llm.page_blocks import PROSE, read_page
from featurelab.session import materialize
from featurelab.sources.tables import read_table

#: Pages of a host that must agree on an element's text to make it template.
MIN_PAGES = 5
#: Wrappers are broadcast up to so many bytes in all; beyond that, pages and wrappers are shuffled by host.
BROADCAST_BYTES = 64 << 20
#: Wrappers of one host are merged in so many parts first.
PARTS = 32
#: Further kinds of elements below one parent have no place in a wrapper. Their text always counts as content.
MAX_SIBLINGS = 160
#: Elements of all wrappers that a task gathers before it passes them on.
MAX_NODES = 200_000
VARIES = "*"
Outline = tuple[tuple[int, str], ...]


class Wrapper:
    """Elements of a host's pages: parent and label of each, the pages that have text there, that text's digest and its characters."""

    def __init__(self, stored: str | None = None):
        self.nodes: list[list] = json.loads(stored) if stored else [[-1, "", 0, None, 0]]
        self.children: list[list[int]] = [[] for _ in self.nodes]
        for i, node in enumerate(self.nodes[1:], 1):
            self.children[node[0]].append(i)
        self.places: dict[Outline, list[int]] = {}

    def stored(self) -> str:
        """The wrapper as text, its elements in page order."""
        order, todo = [], [0]
        while todo:
            order.append(todo.pop())
            todo += reversed(self.children[order[-1]])
        at = {node: i for i, node in enumerate(order)}
        return json.dumps([[at.get(self.nodes[i][0], -1), *self.nodes[i][1:]] for i in order], separators=(",", ":"))

    def place(self, outline: Outline, grow: bool = True) -> list[int]:
        """The wrapper's element for each element of an outline. One without a match is added if grow, else it is -1."""
        known = self.places.get(outline)
        if known is None:
            known = self.places[outline] = self._align(outline, grow)
        return known

    def _align(self, outline: Outline, grow: bool) -> list[int]:
        children: list[list[int]] = [[] for _ in outline]
        for i, (parent, _) in enumerate(outline[1:], 1):
            children[parent].append(i)
        best: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

        def match(a: int, b: int) -> int:
            """Elements that match below a and b, these included, with the order of siblings kept."""
            if outline[a][1] != self.nodes[b][1]:
                return 0
            if (a, b) not in best:
                ours, theirs = children[a], self.children[b]
                sums = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
                for i, x in enumerate(ours, 1):
                    for j, y in enumerate(theirs, 1):
                        sums[i][j] = max(sums[i - 1][j], sums[i][j - 1], sums[i - 1][j - 1] + match(x, y))
                pairs, i, j = [], len(ours), len(theirs)
                while i and j:
                    if sums[i][j] == sums[i - 1][j]:
                        i -= 1
                    elif sums[i][j] == sums[i][j - 1]:
                        j -= 1
                    else:
                        i, j = i - 1, j - 1
                        pairs.append((ours[i], theirs[j]))
                best[a, b] = sums[-1][-1] + 1, pairs[::-1]
            return best[a, b][0]

        match(0, 0)
        places, todo = [-1] * len(outline), [(0, 0)]
        while todo:
            a, b = todo.pop()
            places[a] = b
            todo += best[a, b][1] if (a, b) in best else []
        if grow:
            after: dict[int, int] = {}  # by parent, where its next new child goes
            for i, (parent, label) in enumerate(outline[1:], 1):
                siblings = self.children[places[parent]]
                if places[i] < 0 and places[parent] >= 0 and len(siblings) < MAX_SIBLINGS:
                    places[i] = len(self.nodes)
                    self.nodes.append([places[parent], label, 0, None, 0])
                    self.children.append([])
                    siblings.insert(after.get(parent, 0), places[i])
                if places[i] >= 0:
                    after[parent] = siblings.index(places[i]) + 1
        return places

    def _see(self, where: int, pages: int, text: str | None, chars: int) -> None:
        if pages and where >= 0:
            node = self.nodes[where]
            node[2:] = node[2] + pages, text if node[3] in (None, text) else VARIES, node[4] + chars

    def add_page(self, outline: Outline, blocks: list[tuple[int, str]]) -> None:
        texts: dict[int, list[str]] = {}
        for where, text in blocks:
            texts.setdefault(where, []).append(text)
        places = self.place(outline)
        for where, found in texts.items():
            text = "\n".join(found)
            self._see(places[where], 1, blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest(), len(text))

    def add(self, other: Wrapper) -> None:
        places = self.place(tuple((node[0], node[1]) for node in other.nodes))
        for where, node in zip(places, other.nodes, strict=True):
            self._see(where, *node[2:])

    def template(self, min_pages: int = MIN_PAGES) -> frozenset[int]:
        """Elements with one text on all of their pages, min_pages at least.

        An article's title and running text are never among them. If fixed texts make up more than half
        of all text, the pages are copies of one article, which say nothing about the template.
        """
        own = lambda node: node[1] == "h1" or node[1].split(".")[0] in PROSE and self.nodes[node[0]][1] in ("article", "main")
        fixed = [i for i, node in enumerate(self.nodes) if node[3] not in (None, VARIES)]
        if 2 * sum(self.nodes[i][4] for i in fixed) > sum(node[4] for node in self.nodes):
            return frozenset()
        return frozenset(i for i in fixed if self.nodes[i][2] >= min_pages and not own(self.nodes[i]))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host, as (host, wrapper), from the columns host and html of pages."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Wrapper] = defaultdict(Wrapper)
        stored = lambda: pa.RecordBatch.from_arrays([pa.array(wrappers, pa.string()), pa.array([w.stored() for w in wrappers.values()], pa.string())], ["host", "wrapper"])
        nodes = 0
        for batch in batches:
            for host, html in zip(batch.column("host"), batch.column("html"), strict=True):
                page, wrapper = read_page(html.as_py()), wrappers[host.as_py()]
                before = len(wrapper.nodes) + len(wrapper.places)
                wrapper.add_page(*page)
                nodes += len(wrapper.nodes) + len(wrapper.places) - before
                if nodes > MAX_NODES:
                    yield stored()
                    wrappers.clear()
                    nodes = 0
        yield stored()

    def merge(some: pa.Table) -> pa.Table:
        wrapper = Wrapper()
        for stored in sorted(some["wrapper"].to_pylist()):
            wrapper.add(Wrapper(stored))
        return pa.table({"host": some["host"][:1], "wrapper": [wrapper.stored()]})

    found = pages.where("host != '' and html is not null").select("host", "html").mapInArrow(learn, "host string, wrapper string")
    parts = found.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(PARTS)).alias("part")).applyInArrow(merge, "host string, wrapper string")
    return parts.groupBy("host").applyInArrow(merge, "host string, wrapper string")


@lru_cache(maxsize=512)
def _known(stored: str) -> tuple[Wrapper, frozenset[int]]:
    wrapper = Wrapper(stored)
    return wrapper, wrapper.template()


def content(html: str | None, stored: str | None) -> str:
    """Text of a page without its host's template, blocks joined by one space."""
    outline, blocks = read_page(html or "")
    if stored:
        wrapper, template = _known(stored)
        if template:
            places = wrapper.place(outline, grow=False)
            blocks = [(where, text) for where, text in blocks if places[where] not in template]
    return " ".join(text for _, text in blocks)


def main_texts(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """All columns of pages and the main text of each row.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts and readers'
    comments, told by their markup, and what the pages of a host have in common. A null or empty
    page has an empty text. Pages without a host, and those of hosts with few pages, go by their markup
    alone. Repeated rows each get a row.
    """
    host = F.translate(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "://([^/?#]*)", 1), UPPER, LOWER)
    wrappers = materialize(host_wrappers(pages.select(host.alias("host"), F.col(html).alias("html")))).withColumnsRenamed({"host": "_host", "wrapper": "_wrapper"})
    size = wrappers.agg(F.sum(F.octet_length("_wrapper") + F.octet_length("_host") + 64)).first()[0] or 0
    known = pages.join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, host == F.col("_host"), "left")

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, stored: pa.Array) -> pa.Array:
        return pa.array([content(h.as_py(), w.as_py()) for h, w in zip(htmls, stored, strict=True)], pa.string())

    return known.select(*(pages[c] for c in pages.columns if c != into), extract(F.col(html), F.col("_wrapper")).alias(into))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    found = main_texts(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
