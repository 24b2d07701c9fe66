"""Main text of web pages: boosted trees over DOM nodes, decoded as one consistent choice per page.

A page is parsed into its elements. Each sectioning element (not inline markup, and not a plain
paragraph, heading or list item, which go with what holds them) gets features: density of text and links in its
subtree, words of its tag, class, id and role and of those above it, depth, and how it compares with its siblings.
Boosted trees give the odds that it holds main text. The choice that fits the odds best is then taken among
those in which nothing is kept inside a dropped element, so an ancestor and its descendants never contradict.

The trees are fitted by Spark MLlib on made-up page layouts with known main text (see layouts.py), whose
number is TRAINING_PAGES.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.hashing import slices
from vidpulse.llm.layouts import MAIN_MARK, page

TRAINING_PAGES = 600
TREES, DEPTH = 20, 4

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements without text of the page itself.
SILENT = frozenset("head script style title noscript template iframe object svg canvas select option button textarea audio video".split())
#: What can stand in a head; any other tag ends it, as </head> may be left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Blocks that go with the element that holds them, unless they have a class, id or role.
PLAIN = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dt dd tr td th tbody thead figcaption".split())
#: An opening tag ends open elements of these kinds, up to the nearest element of the second list.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Words in tags, classes, ids and roles that speak for and against main text.
MAIN_WORDS = frozenset("article main content post entry body story text".split())
SIDE_WORDS = frozenset("nav navigation menu header masthead footer aside sidebar ad ads advert advertisement banner sponsor sponsored promo "
                       "cookie consent notice alert popup modal comment comments discussion replies reply share social related recommended "
                       "form login signup subscribe newsletter search breadcrumb breadcrumbs widget toolbar copyright legal pagination tags "
                       "contentinfo complementary dialog".split())
_WORDS = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """Elements in page order with their parents, and the text pieces with the element and block they belong to."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.words, self.parents = ["html"], [set()], [-1]
        self.pieces: list[tuple[int, int, str]] = []
        self.open, self.silent, self.block = [0], 0, 0
        self.depths: dict[str, list[int]] = {}  # of the open elements of each tag, so that none are searched for
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag not in INLINE:
                self.block += 1
            return
        if tag not in INLINE:
            self.block += 1
            closes, stops = ENDS.get(tag, ({"p"}, {"table", "button"}))
            if (depth := self._deepest(closes)) > self._deepest(stops):
                self._leave(depth)
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(len(self.tags))
        self.parents.append(self.open[-2])
        self.tags.append(tag)
        self.words.append(set(_WORDS.findall(named.lower())))
        self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes no element in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if depth := self._deepest({tag}):
            self._leave(depth)

    def _deepest(self, tags: set[str]) -> int:
        """The depth of the innermost open element with one of these tags, 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def _leave(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.silent -= self.tags[node] in SILENT
            self.depths[self.tags[node]].pop()
        del self.open[depth:]

    def _end_head(self) -> None:
        if self.tags[self.open[-1]] == "head":
            self._leave(len(self.open) - 1)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.silent:
            self.pieces.append((self.open[-1], self.block, data))


def sections(found: Page) -> tuple[list[int], np.ndarray]:
    """For every element the section it belongs to (by number), and the features of the sections."""
    section, count = [], 0
    for tag, words in zip(found.tags, found.words):
        parent = section_of[found.parents[len(section)]] if (section_of := section) else -1
        if parent >= 0 and (tag in INLINE or tag in PLAIN and not words & (SIDE_WORDS | MAIN_WORDS)):
            section.append(parent)
        else:
            section.append(count)
            count += 1
    up, depth = np.full(count, -1), np.zeros(count)
    text, links, elements, marks, blocks = (np.zeros(count) for _ in range(5))
    side, main, side_above, main_above = (np.zeros(count) for _ in range(4))
    in_link: list[bool] = []
    for node, (tag, words, parent) in enumerate(zip(found.tags, found.words, found.parents)):
        own = section[node]
        in_link.append(tag == "a" or parent >= 0 and in_link[parent])
        elements[own] += 1
        if parent < 0 or section[parent] != own:
            words = words | {tag}
            side[own], main[own] = len(words & SIDE_WORDS), len(words & MAIN_WORDS)
            if parent >= 0:
                above = section[parent]
                up[own], depth[own] = above, depth[above] + 1
                side_above[own], main_above[own] = side_above[above] + side[above], main_above[above] + main[above]
    start, last = np.full(count, -1.0), -1
    total = 0
    for node, block, data in found.pieces:
        own, size = section[node], len(data.strip())
        if size:
            start[own] = total if start[own] < 0 else start[own]
            text[own] += size
            links[own] += size * in_link[node]
            marks[own] += data.count(".") + data.count(",")
            blocks[own] += block != last
            last, total = block, total + size
    own_text = text.copy()
    for child in range(count - 1, 0, -1):
        for column in (text, links, elements, marks, blocks):
            column[up[child]] += column[child]
        if start[child] >= 0:
            start[up[child]] = start[child] if start[up[child]] < 0 else min(start[child], start[up[child]])
    around = text[np.maximum(up, 0)]
    siblings = np.bincount(up[1:], minlength=count)[np.maximum(up, 0)] if count > 1 else np.zeros(count)
    some, all_text = np.maximum(text, 1), max(total, 1)
    return section, np.stack([depth, np.log1p(text), links / some, text / elements, marks / some, text / np.maximum(blocks, 1), text / all_text,
                              np.maximum(start, 0) / all_text, text / np.maximum(around, 1), siblings, own_text / some,
                              side, main, side_above, main_above], axis=1), up


def fit(spark: SparkSession) -> list:
    """The boosted trees, as nested tuples (feature, threshold, left, right) with numbers as leaves."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.linalg import Vectors

    rows = []
    for seed in range(TRAINING_PAGES):
        found = Page(page(seed))
        section, features, up = sections(found)
        holds = np.zeros(len(features), bool)
        for node, _, data in found.pieces:
            holds[section[node]] |= MAIN_MARK in data
        for child in range(len(up) - 1, 0, -1):
            holds[up[child]] |= holds[child]
        rows += [(Vectors.dense(f), float(h)) for f, h in zip(features[1:].tolist(), holds[1:].tolist())]
    data = spark.createDataFrame(rows, ["features", "label"]).coalesce(2)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(data)
    trees = []
    for weight, text in zip(model.treeWeights, re.split(r"Tree \d+ \(weight [^)]*\):\n", model.toDebugString)[1:]):
        trees.append(_tree(iter(text.splitlines()), weight))
    return trees


def _tree(lines: Iterator[str], weight: float):
    """Reads one tree from the description that MLlib prints."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return weight * float(line.split()[1])
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree(lines, weight)
    next(lines)
    return int(feature), float(threshold), left, _tree(lines, weight)


def _value(tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(features), tree)
    left = features[:, tree[0]] <= tree[1]
    out = np.empty(len(features))
    out[left], out[~left] = _value(tree[2], features[left]), _value(tree[3], features[~left])
    return out


def _text(found: Page, section: list[int], up: np.ndarray, odds: np.ndarray) -> str:
    best = odds.copy()
    best[0] = 0.0
    for child in range(len(up) - 1, 0, -1):
        best[up[child]] += max(best[child], 0.0)
    kept = [True]
    for child in range(1, len(up)):
        kept.append(kept[up[child]] and best[child] > 0)
    blocks: dict[int, list[str]] = {}
    for node, block, data in found.pieces:
        if kept[section[node]]:
            blocks.setdefault(block, []).append(data)
    texts = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(text for text in texts if text)


def _extract(batches: Iterator[pa.RecordBatch], trees: list) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            pages = [Page(html or "") for html in part["html"].to_pylist()]
            parts = [sections(found) for found in pages]
            features = np.concatenate([x[1] for x in parts])
            odds = np.split(2 * sum(_value(tree, features) for tree in trees), np.cumsum([len(x[1]) for x in parts])[:-1])
            texts = [_text(found, section, up, own) for found, (section, _, up), own in zip(pages, parts, odds)]
            yield pa.record_batch([part["page_id"], part["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


_trees = lru_cache(maxsize=1)(fit)


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (blocks joined by an empty line; empty if there is none), n_chars.

    Pages need page_id, url and html. A null html is an empty page.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    found = rows.mapInArrow(partial(_extract, trees=_trees(pages.sparkSession)), "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of a folder."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"))
