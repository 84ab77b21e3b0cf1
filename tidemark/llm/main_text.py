"""Main text of web pages by gradient-boosted trees over the nodes of their element tree.

The trees give every node the chance that all its text belongs to the article.  Decoding then
picks, for the tree as a whole, the most likely set of choices in which nothing inside a dropped
node is kept and nothing inside a kept node is dropped.
"""

from __future__ import annotations

import math
import re
from operator import add
from random import Random
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.html import Element, parse_html
from tidemark.llm.common import map_arrow
from tidemark.llm.page_layouts import practice_page

if TYPE_CHECKING:
    from pyspark.ml.classification import GBTClassificationModel

# Pages whose texts are used for practice, and pages made of them.
SAMPLE_PAGES = 300
PRACTICE_PAGES = 800

# Tags of a whole page, which hold its article and all else.
WHOLE = frozenset(("#page", "#document", "html", "body"))

# Chance that another node holds both the article, or part of it, and something else.
MIXED = 0.3

INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Formulas stand within their sentence.
INLINE |= frozenset("math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover mstyle mpadded mfenced menclose mtable mtr mtd".split())
SILENT = frozenset("head script style noscript template svg annotation iframe object audio video canvas select option button textarea title".split())

# Tags and words in class, id and role attributes that tell parts of a page apart.
TAGS = {tag: kind for kind, tags in enumerate("article|main|section|div|p|text|nav|header|footer|aside|form|ul ol|li|table tr td|h1 h2 h3 h4 h5 h6".split("|"), 1) for tag in tags.split()}
TAG_KINDS = np.arange(16)
TOKENS = [
    "article|content|post|entry|story|text|main|body|blog",
    "nav|menu|breadcrumbs?|links|tabs|pagination|pager",
    "header|masthead|top|logo|branding",
    "footer|copyright|legal|info|colophon",
    "sidebar|widget|aside|related|recommended|right|left|popular|trending|more",
    "cookies?|consent|notice|alert|banner|gdpr|popup|modal|privacy|warning|message",
    "ads?|adverts?|advertisement|sponsor(ed)?|promo(tion)?|adsense",
    "subscribe|newsletter|login|signup|search|form|register|signin",
    "comments?|discussion|responses?|repl(y|ies)|commentlist|disqus|reviews?",
    "share|social|tags|meta|author|byline|follow",
]
TOKEN = re.compile("|".join(f"({x})" for x in (re.sub(r"\((?!\?)", "(?:", y) for y in TOKENS)))
WORDS = re.compile(r"[a-z]+")


class Page:
    """The text blocks of a page and the nodes that hold them, parents before children."""

    def __init__(self, html: str):
        self.parents: list[int] = [-1]
        self.tags: list[str] = ["#page"]
        self.tokens: list[int] = [0]
        self.marks: list[str | None] = [None]
        self.blocks: list[tuple[int, str, int]] = []  # node, text, characters in links
        self.controls: list[int] = [0]
        self.read(parse_html(html))

    def add(self, parent: int, tag: str, tokens: int = 0, mark: str | None = None) -> int:
        for values, value in ((self.parents, parent), (self.tags, tag), (self.tokens, tokens), (self.marks, mark or self.marks[parent]), (self.controls, 0)):
            values.append(value)
        return len(self.parents) - 1

    def read(self, root: Element) -> None:
        run: list[str] = []
        linked = 0

        def close(node: int) -> None:
            nonlocal linked
            if run and (text := " ".join("".join(run).split())):
                self.blocks.append((self.add(node, "text"), text, min(linked, len(text))))
            run.clear()
            linked = 0

        # What is still to be read: an element or text, its node, whether it is in a link.
        # An entry without element ends a block.
        ahead: list[tuple[Element | str | None, int, bool]] = [(root, 0, False)]
        while ahead:
            item, node, link = ahead.pop()
            if item is None:
                close(node)
            elif isinstance(item, str):
                run.append(item)
                linked += len(item) * link
            elif item.tag in SILENT or item.tag == "input":
                self.controls[node] += item.tag in ("input", "button", "select", "textarea")
            elif item.tag in INLINE:
                ahead.extend((x, node, link or item.tag == "a") for x in reversed(item.children))
            else:
                close(node)
                if item.tag != "br":
                    inner = self.add(node, item.tag, attribute_tokens(item.attrs), item.attrs.get("data-main"))
                    ahead.append((None, inner, False))
                    ahead.extend((x, inner, link) for x in reversed(item.children))
        close(0)


def attribute_tokens(attrs: dict[str, str]) -> int:
    """Bits of the ``TOKENS`` groups that class, id and role name."""
    found = 0
    if attrs:
        for word in WORDS.findall(" ".join(attrs.get(x, "") for x in ("class", "id", "role")).lower()):
            if match := TOKEN.fullmatch(word):
                found |= 1 << match.lastindex - 1
    return found


def node_features(page: Page) -> np.ndarray:
    """One row per node: subtree density, attribute tokens, depth, and place among its siblings."""
    n = len(page.parents)
    # Characters, linked characters, sentence marks, blocks, long blocks, nodes, controls, titles of each subtree.
    sums = [[0, 0, 0, 0, 0, 1, x, tag == "h1"] for x, tag in zip(page.controls, page.tags)]
    before, seen = [0] * n, 0
    for node, text, linked in page.blocks:
        sums[node][:5] = len(text), linked, text.count(".") + text.count(","), 1, len(text) > 120
    tags = [TAGS.get(x, 0) for x in page.tags]
    depth, above, around, order, children = [0] * n, [0] * n, [0] * n, [0] * n, [0] * n
    for i, p in enumerate(page.parents):
        before[i] = seen
        seen += sums[i][0]
        if i:
            depth[i], above[i], order[i] = depth[p] + 1, above[p] | page.tokens[p], children[p]
            around[i] = around[p] | 1 << tags[p]
            children[p] += 1
    for i in range(n - 1, 0, -1):
        sums[page.parents[i]] = list(map(add, sums[page.parents[i]], sums[i]))
    parents, tokens, above = np.array(page.parents), np.array(page.tokens), np.array(above)
    before, depth, order, children, sums, tags, around = map(np.array, (before, depth, order, children, sums, tags, around))
    p = np.maximum(parents, 0)
    chars, total = sums[:, 0], max(1.0, sums[0, 0])
    some = np.maximum(1, chars)
    bits = 1 << np.arange(len(TOKENS))
    return np.column_stack([
        np.log1p(chars), sums[:, 1] / some, sums[:, 2] / some, np.log1p(chars / np.maximum(1, sums[:, 3])), sums[:, 4],
        np.log1p(chars / sums[:, 5]), sums[:, 6], chars / total, before / total, depth, order, children[p],
        chars / np.maximum(1, chars[p]), chars[p] / total, sums[p, 1] / np.maximum(1, chars[p]), children,
        sums[:, 7], sums[p, 7], sums[p, 4], sums[p[p], 7], chars[p[p]] / total,
        tags[:, None] == TAG_KINDS, (around[:, None] >> TAG_KINDS & 1) > 0,
        (tokens[:, None] & bits) > 0, (above[:, None] & bits) > 0,
    ]).astype(np.float64)


class Trees:
    """Fitted trees as plain arrays, to be used in tasks."""

    def __init__(self, model: GBTClassificationModel):
        self.weights = list(model.treeWeights)
        self.trees = []
        for tree in model.trees:
            rows: list[list[float]] = []
            self.flatten(tree._java_obj.rootNode(), rows)
            self.trees.append(np.array(rows))

    def flatten(self, node: object, rows: list[list[float]]) -> int:
        """Append ``node`` and what is below as (feature, threshold, left, right, value); a leaf leads to itself."""
        at = len(rows)
        rows.append([0, 0, at, at, node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            rows[at][:2] = split.featureIndex(), split.threshold()
            rows[at][2] = self.flatten(node.leftChild(), rows)
            rows[at][3] = self.flatten(node.rightChild(), rows)
        return at

    def chance(self, features: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(features)), np.arange(len(features))
        for weight, tree in zip(self.weights, self.trees):
            at = np.zeros(len(features), np.int64)
            while True:
                left = features[every, tree[at, 0].astype(np.int64)] <= tree[at, 1]
                below = np.where(left, tree[at, 2], tree[at, 3]).astype(np.int64)
                if (below == at).all():
                    break
                at = below
            total += weight * tree[at, 4]
        return 1 / (1 + np.exp(-2 * total))


def fit_trees(pages: DataFrame, sample_pages: int, practice_pages: int) -> Trees:
    """Learn from practice pages made of the texts of a bounded sample of ``pages``."""
    # Imported here, because the workers that read pages load this module too.
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    # Keys are chosen first, so that only the chosen pages leave their partitions.
    keyed = pages.where("html is not null").select(F.xxhash64("page_id", "html").alias("key"), "html")
    chosen = keyed.select("key").orderBy("key").limit(sample_pages)
    sample = keyed.join(F.broadcast(chosen), "key", "left_semi").dropDuplicates(["key"]).select("html").collect()
    texts = sorted({text for row in sample for _, text, _ in Page(row["html"]).blocks if len(text) > 40}) or ["Nothing to read here, only a short sentence."]
    random, rows = Random(11), []
    for _ in range(practice_pages):
        page = Page(practice_page(texts, random))
        known = [{mark} - {None} for mark in page.marks]
        for i in range(len(known) - 1, 0, -1):
            known[page.parents[i]] |= known[i]
        rows += [(float(*mark), x) for mark, x in zip(known, node_features(page)) if len(mark) == 1]
    data = pages.sparkSession.createDataFrame(pd.DataFrame(rows, columns=["label", "features"]), "label double, features array<double>")
    data = data.select("label", array_to_vector("features").alias("features")).repartition(4).persist()
    try:
        return Trees(GBTClassifier(maxIter=16, maxDepth=5, stepSize=0.4, seed=3).fit(data))
    finally:
        data.unpersist()


def kept_blocks(page: Page, chances: np.ndarray) -> list[str]:
    """Blocks of the most likely choice for the whole tree.

    A node is kept whole, dropped whole, or left to its children; only the last lets them differ.
    """
    chances = np.clip(chances, 1e-4, 1 - 1e-4)
    keep, drop = np.log(chances).tolist(), np.log(1 - chances).tolist()
    n = len(keep)
    split: list[float | None] = [None] * n  # stays so for nodes without text below other nodes
    holds = {node for node, _, _ in page.blocks}
    for i in range(n - 1, 0, -1):
        if i in holds:
            p = page.parents[i]
            holds.add(p)
            best = max(keep[i], drop[i]) if split[i] is None else max(keep[i], drop[i], split[i])
            split[p] = (page.tags[p] not in WHOLE and math.log(MIXED) if split[p] is None else split[p]) + best
            keep[p] += keep[i]
            drop[p] += drop[i]
    choice = [0] * n  # 1 keeps, -1 drops, 0 leaves it to the children
    for i in range(n):
        if i and choice[page.parents[i]]:
            choice[i] = choice[page.parents[i]]
        elif split[i] is None or split[i] <= max(keep[i], drop[i]):
            choice[i] = 1 if keep[i] > drop[i] else -1
    return [text for node, text, _ in page.blocks if choice[node] == 1]


def extract_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, practice_pages: int = PRACTICE_PAGES) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    ``text`` has the blocks of the article in page order, one per line, with character references
    decoded and single spaces inside a block.  A line break (``br``) ends a block.  Formulas are text; drawings,
    controls and what only browsers without scripts show are not.  Markup that is never closed is skipped.  It is empty for null and empty pages and for pages
    without an article.  Repeated rows and null ids get a row each; other columns are ignored.
    """
    trees = fit_trees(pages, sample_pages, practice_pages)

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        read = [Page(html or "") for html in batch.column("html").to_pylist()]
        features = [node_features(page) for page in read]
        ends = np.cumsum([len(x) for x in features])[:-1] if features else []
        chances = np.split(trees.chance(np.concatenate(features)), ends) if features else []
        texts = ["\n".join(kept_blocks(*x)) for x in zip(read, chances)]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": [len(x) for x in texts]}

    return map_arrow(pages.select("page_id", "url", "html"), rows, "page_id long, url string, text string, n_chars long")
