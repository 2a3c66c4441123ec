"""The main text of web pages, by a graphical model on the tree of the page."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.page_layouts import labelled_pages

#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset(("script", "style", "head", "title", "noscript", "template", "iframe", "svg", "select", "textarea"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
#: Elements within a line; all others begin a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
#: A new element of the first kind ends an open one of the second.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
#: Elements that can stand in a head; anything else ends it, with or without its end tag.
IN_HEAD = frozenset(("base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"))
SMOOTH = 0.02


@dataclass
class PageTree:
    """Blocks and runs of text; a parent always comes before its children."""

    parent: list[int] = field(default_factory=list)
    signs: list[tuple[str, ...]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    label: list[int] = field(default_factory=list)

    def add(self, parent: int, signs: Iterable[str], text: str | None, label: int) -> int:
        self.parent.append(parent)
        self.signs.append(tuple(signs))
        self.text.append(text)
        self.label.append(label)
        return len(self.parent) - 1


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tree = PageTree()
        self.open: list[tuple[str, int]] = []
        #: Where each kind of element stands in ``open``, and where blocks do.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []
        self.begin("", self.tree.add(-1, ("page",), None, 0))
        self.hidden = self.links = self.linked = 0
        self.run: list[str] = []

    def begin(self, tag: str, node: int) -> None:
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.open.append((tag, node))

    def flush(self) -> None:
        """End the current run of text and hang it below the innermost open block."""
        text = " ".join("".join(self.run).split())
        if text:
            at, words = self.open[-1][1], text.count(" ") + 1
            share = min(1.0, self.linked / len(text))
            signs = (f"words {min(5, words.bit_length())}", f"links {0 if share < 0.2 else 1 if share < 0.7 else 2}")
            self.tree.add(at, signs, text, self.tree.label[at])
        self.run, self.linked = [], 0

    def leave_head(self, tag: str = "") -> None:
        """End an open head if ``tag``, or text for an empty one, can't stand in it."""
        if tag == "body":
            self.close_element("head", within=("template",))
        elif self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.close_element("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            self.leave_head(tag)
        if tag in VOID:
            self.run.append(" ")
            if tag == "hr":
                self.flush()
            return
        if tag in INLINE:
            self.links += tag == "a"
            self.begin(tag, self.open[-1][1])
            return
        found = {k: v or "" for k, v in attrs}
        if tag in ("html", "body"):  # both are the page itself, which has them whether their tags are written or not
            if found.get("data-main") == "1":
                self.tree.label[0] = 1
            return
        if not self.hidden:
            self.flush()
            for ended in ENDS.get(tag, ("p",)):
                self.close_element(ended, within=("table", "ul", "ol", "dl"))
        names = re.findall(r"[a-z]+", " ".join(found.get(k, "") for k in ("class", "id", "role")).lower())
        above = self.open[-1][1]
        label = int(found["data-main"]) if found.get("data-main") in ("0", "1") else self.tree.label[above]
        self.begin(tag, self.tree.add(above, (f"<{tag}>", *dict.fromkeys(names)), None, label))
        self.hidden += tag in HIDDEN

    def close_element(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag`` and all in it, unless it lies outside an element of ``within``."""
        if not tag or not self.places[tag]:
            return
        i = self.places[tag][-1]
        if any(self.places[w] and self.places[w][-1] > i for w in within) or tag in INLINE and self.blocks[-1] > i:
            return
        if tag not in INLINE:
            self.flush()
        for name, _ in self.open[i:]:
            self.places[name].pop()
            self.links -= name == "a"
            self.hidden -= name in HIDDEN
        del self.open[i:]
        while self.blocks[-1] >= i:
            self.blocks.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.run.append(" ")
        else:
            self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self.leave_head()
        if not self.hidden:
            self.run.append(data)
            self.linked += len(data) if self.links else 0


def page_tree(html: str) -> PageTree:
    """The blocks of a page. Open elements end where a browser would end them; broken markup is no error."""
    reader = _Reader()
    reader.feed(html)
    if not reader.rawdata.startswith("<!--"):  # a comment without end reaches to the end of the page
        reader.close()
    reader.flush()
    return reader.tree


@dataclass(frozen=True)
class MainTextModel:
    """Log potentials: of a sign given the label of its block, and of a child's label given its parent's.

    Those of parent and child are apart for blocks and for runs of text.
    """

    signs: dict[str, tuple[float, float]]
    child: tuple[tuple[tuple[float, float], ...], ...]

    def marginals(self, tree: PageTree) -> list[float]:
        """The probability of each block to be main text: messages go up the tree, then down."""
        n = len(tree.parent)
        own = [[sum(self.signs.get(s, (0.0, 0.0))[k] for s in signs) for k in (0, 1)] for signs in tree.signs]
        child = [self.child[t is not None] for t in tree.text]
        up = [(0.0, 0.0)] * n
        for i in range(n - 1, 0, -1):
            up[i] = tuple(_log_sum(c[0] + own[i][0], c[1] + own[i][1]) for c in child[i])
            own[tree.parent[i]][0] += up[i][0]
            own[tree.parent[i]][1] += up[i][1]
        down = [(0.0, 0.0)] * n
        for i in range(1, n):
            p = tree.parent[i]
            rest = [own[p][k] + down[p][k] - up[i][k] for k in (0, 1)]
            top = max(rest)
            down[i] = tuple(_log_sum(rest[0] - top + child[i][0][k], rest[1] - top + child[i][1][k]) for k in (0, 1))
        odds = (own[i][0] + down[i][0] - own[i][1] - down[i][1] for i in range(n))
        return [1 / (1 + exp(max(-700.0, min(700.0, x)))) for x in odds]


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(low - high))


def learn_main_text(pages: Iterable[str]) -> MainTextModel:
    """Potentials from labelled pages, by counting."""
    signs, labels, steps = (Counter(), Counter()), Counter(), Counter()
    for tree in map(page_tree, pages):
        for i, label in enumerate(tree.label):
            signs[label].update(tree.signs[i])
            labels[label] += 1
            if i:
                steps[tree.text[i] is not None, tree.label[tree.parent[i]], label] += 1
    weigh = lambda s: tuple(log((signs[k][s] + SMOOTH) / (labels[k] + 2 * SMOOTH)) for k in (0, 1))
    given = lambda run, p: tuple(
        log((steps[run, p, c] + SMOOTH) / (steps[run, p, 0] + steps[run, p, 1] + 2 * SMOOTH)) for c in (0, 1)
    )
    child = tuple(tuple(given(run, p) for p in (0, 1)) for run in (False, True))
    return MainTextModel({s: weigh(s) for s in set(signs[0]) | set(signs[1])}, child)


def main_text(html: str | None, model: MainTextModel) -> str:
    """The blocks that are more likely main text than not, in page order, with an empty line between them."""
    tree = page_tree(html or "")
    return "\n\n".join(t for t, p in zip(tree.text, model.marginals(tree), strict=True) if t and p > 0.5)


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``, from the whole ``html``.

    Character references are decoded and white space within a block becomes
    one blank. A null or empty page, or one without main text, has an empty
    text. Repeated rows get equal texts. Without a ``model`` the one learned
    from this package's labelled layouts is used.
    """
    model = model or learn_main_text(labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), model) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
