"""Extract the main text of web pages with boosted trees over the nodes of the DOM.

The trees score how likely a node leads to main text.  Decoding then picks, from the whole
page down, the nodes with the best total score such that no kept node lies in a dropped one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.session import read_table

_BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6"
    " header hr legend li main menu nav ol optgroup option p pre search section summary table caption colgroup tbody td tfoot th thead tr ul".split()
)
_UNSEEN = frozenset("script style noscript template title textarea select button svg math iframe object video audio canvas".split())
#: Unseen elements that hold no blocks but these, so that any other block ends them.
_HOLDS = {"title": set(), "textarea": set(), "button": {"div"}, "select": {"option", "optgroup", "hr", "div"}, "svg": set(), "math": set()}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind, or any block in the case of p, closes.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LIMITS = frozenset("ul ol dl table".split())
#: Words in class, id and role attributes that hint at what an element holds.
_MAIN_WORDS = frozenset("article main content post entry story body text page hentry blog prose".split())
_OTHER_WORDS = frozenset(
    "nav navigation menu header footer sidebar side aside ad ads advert advertisement banner sponsor promo comment comments reply discussion form search"
    " login subscribe newsletter share social related recommended breadcrumb breadcrumbs cookie consent notice alert popup modal widget toolbar copyright"
    " pagination pager tags meta masthead complementary contentinfo disqus signup".split()
)
_TAG_GROUPS = [{"p", "pre", "blockquote"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "ul", "ol", "dl"}, {"article", "main"}, {"nav", "footer", "header", "aside", "menu", "form"}]


class _Page(HTMLParser):
    """The block elements of a page and the pieces of text between their borders."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hints, self.inputs, self.marks = ["html"], [0], [(0, 0)], [0], [None]
        self.texts: list[tuple[int, list[str], int]] = []  # element, pieces, characters in links
        self.open, self.current, self.unseen, self.links = [("html", 0)], None, None, 0
        self.inside: list[str] = []  # elements open within the unseen one

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            ends = tag in _BLOCKS and self.unseen in _HOLDS and tag not in _HOLDS[self.unseen] and "foreignobject" not in self.inside
            if not ends and tag != "body":
                if tag not in _VOID:
                    self.inside.append(tag)
                return
            self.unseen = None
        if tag in _UNSEEN:
            self.unseen, self.inside = tag, []
            self.inputs[self.open[-1][1]] += tag in ("textarea", "select", "button")
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "input":
            self.inputs[self.open[-1][1]] += 1
        elif tag == "a":
            self.links = 1
        elif tag in _BLOCKS and tag != "html":
            if self.open[-1][0] == "p":
                self.open.pop()
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in _LIMITS:
                    break
                if self.open[i][0] in _CLOSED_BY.get(tag, ()):
                    del self.open[i:]
                    break
            words, mark = set(), None
            for name, value in attrs:
                if name in ("class", "id", "role") and value:
                    words.update(re.split(r"[^a-z]+", value.lower()))
                elif name == "data-keep":
                    mark = value == "1"
            self.tags.append(tag)
            self.parents.append(self.open[-1][1])
            self.hints.append((len(words & _MAIN_WORDS), len(words & _OTHER_WORDS)))
            self.inputs.append(0)
            self.marks.append(mark)
            self.current = None
            if tag not in _VOID:
                self.open.append((tag, len(self.tags) - 1))

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag in self.inside:
                while self.inside.pop() != tag:
                    pass
                return
            around = any(tag == name for name, _ in self.open)
            if tag == self.unseen or around:
                self.unseen = None
            if not around:
                return
        if tag == "a":
            self.links = 0
        elif tag in _BLOCKS:
            self.current = None
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        if self.current is None:
            if data.isspace():
                return
            self.current = [self.open[-1][1], [], 0]
            self.texts.append(self.current)
        self.current[1].append(data)
        self.current[2] += len(data) * self.links


def _parse(html: str) -> tuple[_Page, list[tuple[int, str]]]:
    page = _Page()
    page.feed(html)
    page.close()
    return page, [(node, " ".join("".join(parts).split())) for node, parts, _ in page.texts]


def _features(page: _Page, blocks: list[tuple[int, str]]) -> np.ndarray:
    """A row of features for each element."""
    n = len(page.tags)
    parents = np.array(page.parents)
    own = np.zeros((n, 5))  # characters, characters in links, sentence marks, elements, inputs
    own[:, 3], own[:, 4] = 1, page.inputs
    for (node, text), (_, _, linked) in zip(blocks, page.texts, strict=True):
        own[node, :3] += len(text), min(linked, len(text)), sum(map(text.count, ".,;!?"))
    below, depth = own.copy(), np.zeros(n)
    good, bad = (np.array([h[i] for h in page.hints], float) for i in (0, 1))
    groups = np.array([[t in g for g in _TAG_GROUPS] for t in page.tags], float)
    above = np.zeros((n, 4))  # hints and tag groups of the ancestors
    siblings, alike, place = np.bincount(parents, minlength=n), {}, np.zeros(n)
    for i in range(n - 1, 0, -1):
        below[parents[i]] += below[i]
    for i in range(1, n):
        p = page.parents[i]
        depth[i] = depth[p] + 1
        above[i] = above[p] + (good[p], bad[p], groups[p, 3], groups[p, 4])
        key = (p, page.tags[i])
        place[i] = alike[key] = alike.get(key, 0) + 1
    same = np.array([alike.get((p, t), 1) for p, t in zip(page.parents, page.tags, strict=True)], float)
    size = below[:, 0]
    return np.column_stack([
        depth, np.log1p(own[:, 0]), np.log1p(size), below[:, 1] / (size + 1), below[:, 2] / (size + 1), size / below[:, 3], size / (size[0] + 1),
        np.log1p(below[:, 3]), below[:, 4], siblings[parents], same / np.maximum(1, siblings[parents]), place, np.arange(n) / n, good, bad, above, groups,
    ])


@dataclass
class TreeModel:
    """Boosted trees of equal depth: split features and limits by level order, leaf values."""

    splits: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total, depth = np.full(len(rows), self.start), self.leaves.shape[1].bit_length() - 1
        every = np.arange(len(rows))
        for split, limit, leaf in zip(self.splits, self.limits, self.leaves, strict=True):
            at = np.zeros(len(rows), int)
            for _ in range(depth):
                at = 2 * at + 1 + (rows[every, split[at]] > limit[at])
            total += leaf[at - len(split)]
        return total


def train_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> TreeModel:
    """Gradient boosting of the logistic loss with splits between 32 quantiles."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    share = labels.mean()
    start = float(np.log(share / (1 - share)))
    total, found = np.full(len(rows), start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        split, limit = np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
        at = np.zeros(len(rows), int)
        for node in range(len(split)):
            own, best = np.flatnonzero(at == node), 1e-3
            for feature, edge in enumerate(edges):
                if len(own) and len(edge):
                    g, h = (np.cumsum(np.bincount(bins[own, feature], x[own], len(edge) + 1)) for x in (slope, bend))
                    gain = (g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1))[:-1]
                    if gain.max() > best:
                        best, split[node], limit[node] = gain.max(), feature, edge[gain.argmax()]
            at[own] = 2 * node + 1 + (rows[own, split[node]] > limit[node])
        leaf = at - len(split)
        values = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
        total += values[leaf]
        found.append((split, limit, values))
    return TreeModel(*(np.stack(x) for x in zip(*found, strict=True)), start)


def annotated_pages(count: int, seed: int = 0) -> Iterable[str]:
    """Invented pages in many layouts, whose elements say by ``data-keep`` whether they hold
    main text.  No annotated pages exist for training, so these stand in for them."""
    rng = np.random.default_rng(seed)
    words = np.array(["".join(rng.choice(list("aeinorstl"), n)) + mark for n in range(2, 9) for mark in [""] * 24 + [".", ",", ";"]])

    def pick(*options: str) -> str:
        return options[rng.integers(len(options))]

    def prose(low: int, high: int) -> str:
        return " ".join(words[rng.integers(0, len(words), rng.integers(low, high))]).capitalize() + "."

    def links(n: int) -> str:
        items = [f'<a href="/{i}">{prose(1, 4)}</a>' for i in range(n)]
        return pick("<ul><li>", "<div>") + pick("</li><li>", " | ").join(items) + "</div>" if rng.random() < 0.3 else "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"

    def other(kind: str) -> str:
        tag = {"menu": pick("nav", "div"), "header": pick("header", "div"), "footer": pick("footer", "div"), "sidebar": pick("aside", "div")}.get(kind, pick("div", "section", "aside"))
        names = {
            "menu": ["menu", "main-nav", "navigation"], "header": ["site-header", "masthead", "banner"], "footer": ["footer", "copyright"], "sidebar": ["sidebar", "related", "widget"],
            "notice": ["cookie-notice", "alert", "consent"], "ad": ["ad", "advert", "sponsor-box", "promo"], "form": ["newsletter", "search", "signup"], "comments": ["comments", "comment-list", "discussion"],
        }[kind]
        name = f' {pick("class", "id")}="{pick(*names)}"' if tag in ("div", "section") or rng.random() < 0.4 else ""
        inner = {
            "menu": lambda: links(rng.integers(3, 12)), "header": lambda: pick("", f"<h2>{prose(1, 4)}</h2>") + links(4), "footer": lambda: pick(prose(3, 15), f"<p>{prose(3, 25)}</p>" + links(3)),
            "sidebar": lambda: f"<h3>{prose(1, 4)}</h3>" + pick(links(6), f"<p>{prose(10, 40)}</p>"), "notice": lambda: pick(prose(5, 30), f"<p>{prose(5, 30)}</p>"), "ad": lambda: prose(3, 25),
            "form": lambda: f"<form>{prose(2, 9)}<input name=q><button>Go</button></form>", "comments": lambda: "".join(f'<div class="{pick("comment", "reply")}"><p>{prose(4, 50)}</p></div>' for _ in range(rng.integers(1, 7))),
        }[kind]()
        return f'<{tag}{name} data-keep="0">{inner}</{tag}>'

    def article() -> str:
        parts = [f"<h1>{prose(2, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(int(rng.integers(1, 14))):
            kind = rng.random()
            if kind < 0.8:
                parts.append(f"<p>{pick('', '', '<b>')}{prose(1, pick_size())}{pick('', '', '<br>')}" + pick("</p>", "</p>", "</p>", ""))
            elif kind < 0.86:
                parts.append(f"<h2>{prose(1, 8)}</h2>")
            elif kind < 0.92:
                parts.append("<ul>" + "".join(f"<li>{prose(2, 20)}</li>" for _ in range(rng.integers(2, 6))) + "</ul>")
            elif kind < 0.96:
                parts.append(f"<blockquote>{prose(5, 40)}</blockquote>")
            else:
                parts.append(other(pick("ad", "form", "sidebar")))
        tag = pick("article", "article", "main", "div", "div", "section")
        name = f' class="{pick("content", "post-body", "entry", "story", "col-8", "x1")}"' if tag != "article" or rng.random() < 0.3 else ""
        return f'<{tag}{name} data-keep="1">' + "".join(parts) + f"</{tag}>"

    def pick_size() -> int:
        return int(rng.choice([3, 15, 60, 200]))

    for _ in range(count):
        around = ["menu", "header", "footer", "sidebar", "notice", "ad", "form", "comments"]
        before = [other(k) for k in ("header", "menu", "notice", "ad", "sidebar", "form") if rng.random() < 0.45]
        after = [other(k) for k in rng.permutation(around[3:]).tolist() if rng.random() < 0.35] + [other("footer")] * int(rng.random() < 0.8)
        inner = "".join([*before, article(), *after])
        for _ in range(int(rng.integers(0, 3))):
            inner = f'<div class="{pick("wrap", "container", "page", "row")}">{inner}</div>'
        yield f"<html><head><title>x</title></head><body>{inner}</body></html>"


def train_page_model(pages: int = 500) -> TreeModel:
    """Fit the trees on invented pages; an element counts as main if it holds main text."""
    rows, labels = [], []
    for html in annotated_pages(pages):
        page, blocks = _parse(html)
        keep = [False] * len(page.tags)
        for i in range(1, len(keep)):
            keep[i] = keep[page.parents[i]] if page.marks[i] is None else page.marks[i]
        for i in range(len(keep) - 1, 0, -1):
            keep[page.parents[i]] |= keep[i]
        rows.append(_features(page, blocks))
        labels += keep
    return train_trees(np.concatenate(rows), np.array(labels, float))


def main_blocks(model: TreeModel, pages: list[str]) -> list[list[str]]:
    """The main text's blocks of each page, in page order."""
    parsed = [_parse(html) for html in pages]
    if not parsed:
        return []
    features = [_features(page, blocks) for page, blocks in parsed]
    scores, found, first = model.scores(np.concatenate(features)), [], 0
    for (page, blocks), rows in zip(parsed, features, strict=True):
        value = scores[first : first + len(rows)].tolist()
        first += len(rows)
        for i in range(len(value) - 1, 0, -1):
            value[page.parents[i]] += max(0.0, value[i])
        keep = [True] * len(value)
        for i in range(1, len(value)):
            keep[i] = keep[page.parents[i]] and (value[i] > 0 or page.tags[i] == "body")
        found.append([text for node, text in blocks if keep[node] and text])
    return found


def page_text(model: TreeModel, html: Column) -> Column:
    """The main text of whole pages: character references decoded, white space inside a
    block as one space, an empty line between blocks.  Null, empty and text-free pages give
    an empty text.  Tags may be left out: an element that shows no text, such as a menu's
    button, ends with the element around it at the latest.  Only a script or style without its
    end tag takes the rest of the page, as it does in a browser."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(pages), 200):
            found += ["\n\n".join(b) for b in main_blocks(model, [h or "" for h in pages[start : start + 200].to_pylist()])]
        return pa.array(found, pa.string())

    return extract(html.cast("string"))


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    found = pages.select("page_id", "url", page_text(train_page_model(), F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
