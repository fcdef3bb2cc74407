"""Extract the main text of web pages with a tree-structured graphical model.

Every block element and every run of text in it is a variable: it surrounds the
main text, belongs to it, or is another part of the page.  A node's class words, length and share of links give its own potential; a
second one ties it to its parent, depending on its tag.  Messages go up and down
the tree once (sum-product), which gives each text run its exact marginal.
All potentials are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.sample_pages import labelled_pages

SKIPPED = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg", "iframe", "object"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "img",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Open elements that a new one ends, and the elements beyond which that does not reach.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = {"ul", "ol", "dl", "table", "article", "section", "aside", "main", "nav", "div", "body"}
LISTS = {"ul", "ol", "dl"}
MARK = "data-main"
COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)


class PageTree(HTMLParser):
    """Blocks and text runs of a page, parents before children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.kind, self.features, self.text, self.marks = [-1], ["root"], [[]], [None], [None]
        self.open: list[tuple[str, int]] = [("root", 0)]  # tag and block
        self.skipping = 0
        self.run: list[str] = []
        self.linked = 0
        self.lists: set[int] = set()  # those with an item so far
        self.feed(re.sub(r"<[/!?a-zA-Z][^<>]*$", "", html))
        self.close()
        self._end_run()

    def parse_comment(self, i, report=1):
        """Skip the comment that opens at ``i``; one that never ends reaches to the end of the page."""
        whole = COMMENT.match(self.rawdata, i)
        return whole.end() if whole else len(self.rawdata)

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            share = self.linked / len(text)
            size = min(6, int(math.log2(len(text) + 1) / 1.5))
            features = [f"size={size}", f"links={min(3, math.ceil(share * 3))}", f"stop={text[-1] in '.!?:;'}"]
            # Items of a list are alike, so only the first one's looks count.
            of_list = next((block for tag, block in reversed(self.open) if tag in LISTS), None)
            self._add([] if of_list in self.lists else features, "text", text)
            if of_list is not None:
                self.lists.add(of_list)
        self.run, self.linked = [], 0

    def _add(self, features: list[str], kind: str, text: str | None = None, mark: str | None = None) -> int:
        self.parent.append(self.open[-1][1])
        self.kind.append(kind)
        self.features.append(features)
        self.text.append(text)
        self.marks.append(mark)
        return len(self.parent) - 1

    def _pop(self, to: int) -> None:
        """Close the elements from place ``to`` on."""
        if any(tag not in INLINE for tag, _ in self.open[to:]):
            self._end_run()
        self.skipping -= sum(tag in SKIPPED for tag, _ in self.open[to:])
        del self.open[to:]

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            if tag == "br":
                self.run.append(" ")
            elif tag not in VOID:
                self.open.append((tag, self.open[-1][1]))
            return
        ended = ENDS.get(tag, {"p"})
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ended:
                self._pop(k)
                break
            if self.open[k][0] in SCOPE:
                break
        self._end_run()
        if tag in VOID:
            return
        attrs = dict(attrs)
        named = " ".join(attrs.get(k) or "" for k in ("class", "id", "role"))
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))
        block = self._add([f"name={w}" for w in sorted(words)], tag, None, attrs.get(MARK))
        self.open.append((tag, block))
        self.skipping += tag in SKIPPED

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self._pop(k)
                break
            if tag in INLINE and self.open[k][0] not in INLINE:
                break

    def handle_data(self, data):
        if not self.skipping:
            self.run.append(data)
            if any(tag == "a" for tag, _ in self.open):
                self.linked += len(" ".join(data.split()))


class ContentModel:
    """Potentials of a tree whose nodes surround the main text, belong to it, or are other parts."""

    AROUND, MAIN, OTHER = STATES = range(3)

    def __init__(self, pages: Iterable[str]):
        seen: dict[str, list[float]] = defaultdict(lambda: [0.3] * 3)
        pairs: dict[str, list[list[float]]] = defaultdict(lambda: [[0.0] * 3 for _ in self.STATES])
        every, totals = [[0.3] * 3 for _ in self.STATES], [1.0] * 3
        for html in pages:
            tree = PageTree(html)
            labels = self.labels(tree)
            for k in range(1, len(labels)):
                pairs[tree.kind[k]][labels[tree.parent[k]]][labels[k]] += 1
                every[labels[tree.parent[k]]][labels[k]] += 1
                totals[labels[k]] += 1
                for f in tree.features[k]:
                    seen[f][labels[k]] += 1
        # Chance of a child's state given its parent's; what is known of its tag outweighs the rest.
        self.any_tie = [[n / sum(row) for n in row] for row in every]
        self.ties = {
            kind: [[(n + 2 * p) / (sum(row) + 2) for n, p in zip(row, chances, strict=True)] for row, chances in zip(rows, self.any_tie, strict=True)]
            for kind, rows in pairs.items()
        }
        self.own = {f: [n / t for n, t in zip(row, totals, strict=True)] for f, row in seen.items()}

    def labels(self, tree: PageTree) -> list[int]:
        """States that the marks of a labelled page give."""
        states = [self.AROUND]
        for mark, parent in zip(tree.marks[1:], tree.parent[1:], strict=True):
            states.append(states[parent] if mark is None else self.MAIN if mark == "1" else self.OTHER)
        return states

    def local(self, features: list[str]) -> list[float]:
        """A node's own potential for each state, scaled to sum to one."""
        a = b = c = 1.0
        for f in features:
            if f in self.own:
                x, y, z = self.own[f]
                total = x + y + z
                a, b, c = a * x / total, b * y / total, c * z / total
        total = a + b + c
        return [a / total, b / total, c / total]

    def marginals(self, tree: PageTree) -> list[float]:
        """Probability of each node to be main text, given the whole page."""
        n = len(tree.parent)
        ties = [self.ties.get(kind, self.any_tie) for kind in tree.kind]
        up = [self.local(f) for f in tree.features]  # own potentials times the messages of the children
        sent = [(1.0, 1.0, 1.0)] * n
        for k in range(n - 1, 0, -1):
            (aa, ab, ac), (ba, bb, bc), (ca, cb, cc) = ties[k]
            x, y, z = up[k]
            p, q, r = aa * x + ab * y + ac * z, ba * x + bb * y + bc * z, ca * x + cb * y + cc * z
            sent[k] = p, q, r
            above = up[tree.parent[k]]
            p, q, r = above[0] * p, above[1] * q, above[2] * r
            total = p + q + r
            above[:] = p / total, q / total, r / total
        belief = [(1.0, 0.0, 0.0)] * n  # the root surrounds the main text
        for k in range(1, n):
            (aa, ab, ac), (ba, bb, bc), (ca, cb, cc) = ties[k]
            above, message = belief[tree.parent[k]], sent[k]
            p, q, r = above[0] / message[0], above[1] / message[1], above[2] / message[2]
            x, y, z = up[k]
            x, y, z = x * (aa * p + ba * q + ca * r), y * (ab * p + bb * q + cb * r), z * (ac * p + bc * q + cc * r)
            total = x + y + z
            belief[k] = x / total, y / total, z / total
        return [b[self.MAIN] for b in belief]

    def text(self, html: str | None) -> str:
        if not html:
            return ""
        tree = PageTree(html)
        return "\n".join(t for t, p in zip(tree.text, self.marginals(tree), strict=True) if t and p >= 0.5)


@cache
def default_model() -> ContentModel:
    """The model trained on the labelled pages that come with the library."""
    return ContentModel(labelled_pages())


def main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """Extract the main text of every page; one row per input row.

    Needs page_id, url and html; other columns are not read.  Returns
    ``page_id, url, text, n_chars``.  Blocks are joined by line breaks, white
    space in a block is one space, and character references are decoded.  A
    page that is NULL, empty or without main text gives an empty text.
    """

    extract = (model or default_model()).text  # trained here; tasks get the counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [extract(h.as_py()) for h in part.column(2)]
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def main_text_job(spark, folder: str) -> DataFrame:
    """Main text of every page in ``folder``."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"))
