"""The main text of web pages, by boosted trees over the nodes of their element tree.

Every element of a page is described by the density of its subtree, its depth,
its siblings and the tokens of its name and attributes. Gradient-boosted trees
estimate whether an element holds main text. Decoding is hierarchical: it
takes the most likely set of choices in which no element is kept below one
that is dropped, so an advert inside an article can go while the article
stays, and nothing inside a dropped menu comes back.

The trees are trained on pages that mark their article. In half of the
training rows the tokens are blanked, so that pages without telling names are
judged by their shape. Every training page is also read with a link put into
each paragraph, as articles hold links and the pages at hand may not. Without
any page that marks its article, the part with the most text stands in for it.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 400
# An element named as an advert, a menu, comments and so on, and all within it, needs this much more
# evidence to be kept, as training pages may hold no such element inside an article.
NAMED_ODDS = 8.0

# A quote opens a quoted value only right after an equals sign; elsewhere it is a plain character.
MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
TOKEN = re.compile(r"[a-z]+")
SECOND_WORD = re.compile(r"(<p\b[^>]*>\s*[^\s<]+\s+)([^\s<]+)", re.I)

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not text to read.
HIDDEN = frozenset("script style noscript template svg head iframe object select button textarea".split())
# Elements whose content runs to their own end tag without markup.
RAW = frozenset("script style textarea title".split())
# Elements that stand inside a line; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
# Elements that an element of the same name ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LINES = INLINE | SELF_ENDING | HEADINGS
# Names and attribute tokens that mark the article, and those that mark what surrounds it.
ARTICLE_TOKENS = frozenset("article main content post entry story body text".split())
OTHER_TOKENS = frozenset("""nav menu header footer aside sidebar side ad ads advert advertisement banner promo sponsor
    sponsored cookie consent notice alert popup modal form search login subscribe newsletter comment comments reply
    share social related breadcrumb breadcrumbs pagination toolbar widget copyright legal""".split())


class Node(NamedTuple):
    """An element: its parent's number, depth, name and attribute tokens."""

    parent: int
    depth: int
    name: str
    tokens: frozenset


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Elements in page order, and pieces of text with the element that holds them.

    A piece that is empty marks the border of a block. Unclosed elements end
    with their parent; end tags without a start are ignored.
    """
    nodes = [Node(-1, 0, "", frozenset())]
    pieces: list[tuple[int, str]] = []
    open_at, at = [0], 0
    size = len(page)
    while at < size:
        found = MARKUP.search(page, at)
        begin = found.start() if found else size
        if begin > at:
            pieces.append((open_at[-1], page[at:begin]))
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            pieces.append((open_at[-1], ""))
        if found[1]:
            for i in range(len(open_at) - 1, 0, -1):
                if nodes[open_at[i]].name == name:
                    del open_at[i:]
                    break
            continue
        if name in SELF_ENDING and nodes[open_at[-1]].name == name:
            open_at.pop()
        attributes = " ".join(ATTRIBUTE.findall(found[3])).lower() if found[3] else ""
        tokens = frozenset(TOKEN.findall(attributes)) | {name} if attributes else frozenset((name,))
        nodes.append(Node(open_at[-1], nodes[open_at[-1]].depth + 1, name, tokens))
        if name in VOID or found[3].endswith("/"):
            continue
        open_at.append(len(nodes) - 1)
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(page, at)
            stop = end.start() if end else size
            if stop > at:
                pieces.append((open_at[-1], page[at:stop]))
            at = stop
    _name_by_headings(nodes, pieces)
    return nodes, pieces


def _name_by_headings(nodes: list[Node], pieces: list[tuple[int, str]]) -> None:
    """Add the tokens of a short first heading, such as 'Comments', to those of the part it heads."""
    begun = set()
    for at, piece in pieces:
        if piece.strip():
            above = nodes[at].parent
            words = TOKEN.findall(piece.lower()) if nodes[at].name in HEADINGS and above not in begun else []
            if 0 < len(words) <= 3:
                nodes[above] = nodes[above]._replace(tokens=nodes[above].tokens | OTHER_TOKENS.intersection(words))
            begun |= {at, above}


def features(nodes: list[Node], pieces: list[tuple[int, str]]) -> np.ndarray:
    """One row of numbers for each element."""
    n = len(nodes)
    parent = np.array([x.parent for x in nodes])
    depth = np.array([x.depth for x in nodes])
    own = np.zeros((n, 5))  # characters, characters in links, elements, sentence ends, pieces
    link = [False] * n
    hidden = [False] * n
    for i, x in enumerate(nodes):
        link[i] = x.name == "a" or i > 0 and link[x.parent]
        hidden[i] = x.name in HIDDEN or i > 0 and hidden[x.parent]
    own[:, 2] = 1
    for at, piece in pieces:
        if piece and not hidden[at]:
            own[at] += (len(piece), len(piece) * link[at], 0, piece.count(". ") + piece.endswith("."), 1)
    total = own.copy()
    for i in range(n - 1, 0, -1):
        total[parent[i]] += total[i]
    above = np.maximum(parent, 0)
    children = np.bincount(parent[1:], minlength=n)
    page = max(total[0, 0], 1)
    said = np.zeros((n, 4))
    for i, x in enumerate(nodes):
        good, bad = bool(x.tokens & ARTICLE_TOKENS) and x.name != "body", bool(x.tokens & OTHER_TOKENS)
        said[i] = (good, bad, 0, 0)
        if i:
            said[i, 2:] = np.maximum(said[x.parent, 2:], said[x.parent, :2])
    chars = total[:, 0]
    return np.column_stack([
        np.log1p(chars), chars / page, chars / total[:, 2], total[:, 1] / np.maximum(chars, 1),
        total[:, 3] / np.maximum(total[:, 4], 1), np.log1p(own[:, 0]), depth, children, children[above],
        chars / np.maximum(chars[above], 1), total[above, 1] / np.maximum(chars[above], 1), hidden, said])


TOKEN_FEATURES = slice(12, 16)


class Trees(NamedTuple):
    """Boosted trees of fixed depth: split feature and threshold of each inner node, value of each leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float


def predict(trees: Trees, x: np.ndarray) -> np.ndarray:
    """Log odds of every row."""
    score = np.full(len(x), trees.start)
    rows, inner = np.arange(len(x)), trees.feature.shape[1]
    for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value):
        at = np.zeros(len(x), int)
        while at[0] < inner if len(at) else False:
            at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
        score += value[at - inner]
    return score


def boost(x: np.ndarray, y: np.ndarray, count: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32) -> Trees:
    """Fit trees to the logistic loss by histograms of gradients."""
    mean = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    start = float(np.log(mean / (1 - mean)))
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0) if len(x) else np.zeros((bins - 1, 16))
    binned = np.stack([np.searchsorted(cuts[:, j], x[:, j], "left") for j in range(x.shape[1])], axis=1)
    inner, wide = 2 ** depth - 1, x.shape[1]
    feature, threshold = np.zeros((count, inner), int), np.full((count, inner), np.inf)
    value, score = np.zeros((count, inner + 1)), np.full(len(x), start)
    for t in range(count):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        at = np.zeros(len(x), int)
        for node in range(inner):
            here = at == node
            g, h = (np.stack([np.bincount(binned[here, j], w[here], bins) for j in range(wide)]).cumsum(1)
                    for w in (slope, bend))
            gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
            j, cut = np.unravel_index(np.argmax(gain[:, :-1]), gain[:, :-1].shape)
            if gain[j, cut] > 1e-6:
                feature[t, node], threshold[t, node] = j, cuts[cut, j]
            at[here] = 2 * node + 1 + (x[here, feature[t, node]] > threshold[t, node])
        leaf = at - inner
        value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        score += value[t, leaf]
    return Trees(feature, threshold, value, start)


def marked_article(nodes: list[Node]) -> np.ndarray | None:
    """Which elements hold text of the marked article; None if the page marks none."""
    inside = np.zeros(len(nodes), bool)
    for i, x in enumerate(nodes[1:], 1):
        inside[i] = (inside[x.parent] or x.name in ("article", "main")) and not (
            x.name in HIDDEN or x.tokens & OTHER_TOKENS)
    if not inside.any():
        return None
    holds = inside.copy()
    for i in range(len(nodes) - 1, 0, -1):
        holds[nodes[i].parent] |= holds[i]
    return holds


def densest_part(nodes: list[Node], pieces: list[tuple[int, str]]) -> np.ndarray:
    """Which elements hold the part with most of the page's text, found by descending from the root."""
    rows = features(nodes, pieces)
    chars = np.where(rows[:, 13] + rows[:, 11] > 0, 0, np.expm1(rows[:, 0]) * (1 - rows[:, 3]))
    at = 0
    while True:
        below = [i for i in range(at + 1, len(nodes)) if nodes[i].parent == at and nodes[i].name not in LINES]
        best = max(below, key=lambda i: chars[i], default=at)
        if best == at or chars[best] < 0.6 * chars[at]:
            break
        at = best
    holds = np.zeros(len(nodes), bool)
    holds[at] = True
    for i in range(at + 1, len(nodes)):
        holds[i] = holds[nodes[i].parent] and chars[i] > 0
    while at > 0:
        at = nodes[at].parent
        holds[at] = True
    return holds


def train(pages: DataFrame, page: str = "html", key: str = "page_id", most: int = TRAINING_PAGES) -> Trees:
    """Fit the trees on about ``most`` pages, chosen by a hash of the key.

    If any of them marks its article, only such pages count.
    """
    share = min(1.0, most / max(pages.count(), 1))
    chosen = pages.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def work(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for page in (text or "", SECOND_WORD.sub(r'\1<a href="#">\2</a>', text or "")):
                    nodes, pieces = parse(page)
                    label = marked_article(nodes)
                    marked = label is not None
                    rows = np.column_stack([features(nodes, pieces), np.full(len(nodes), marked),
                                            label if marked else densest_part(nodes, pieces)])
                    yield pa.RecordBatch.from_arrays([pa.array(rows.tolist(), pa.list_(pa.float64()))], ["row"])

    rows = np.array([r.row for r in chosen.select(page).mapInArrow(work, "row array<double>").toLocalIterator()])
    rows = rows.reshape(-1, 18)
    marked = rows[:, -2] > 0
    rows = np.delete(rows[marked] if marked.any() else rows, -2, axis=1)
    x, y = rows[:, :-1], rows[:, -1]
    blank = x.copy()
    blank[:, TOKEN_FEATURES] = 0
    return boost(np.concatenate([x, blank]), np.concatenate([y, y]))


def decode(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """The most likely choice for all elements in which nothing is kept below a dropped one.

    Elements inside a line, such as links, follow what holds them, unless
    they are named as an advert or the like.
    """
    follows = np.array([x.name in INLINE and not x.tokens & OTHER_TOKENS for x in nodes])
    odds = np.where(follows, 0, odds)
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    for i in range(len(nodes) - 1, 0, -1):
        above = nodes[i].parent
        keep[above] += keep[i] if follows[i] else max(keep[i], drop[i])
        drop[above] += drop[i]
    kept = keep > drop
    for i, x in enumerate(nodes[1:], 1):
        kept[i] = (follows[i] or kept[i]) and kept[x.parent] and x.name not in HIDDEN
    return kept


def main_text(page: str, trees: Trees) -> str:
    """The text of the kept elements: blocks in page order, joined by one space."""
    nodes, pieces = parse(page)
    rows = features(nodes, pieces)
    good, bad = rows[:, 12] > 0, rows[:, 13] > 0
    named = bad & ~good
    for i, x in enumerate(nodes[1:], 1):
        named[i] |= named[x.parent] and not good[i]
    kept = decode(nodes, predict(trees, rows) - NAMED_ODDS * named)
    text = "".join(piece if piece else "\n" for at, piece in pieces if kept[at] or not piece)
    return " ".join(html.unescape(text).split())


def extract_text(pages: DataFrame, trees: Trees, page: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each whole page; null and empty pages give an empty text.

    Broken markup is read as far as it goes. An existing column of the added
    name is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)
    keep = [c for c in pages.columns if c.lower() != text.lower()]
    at = pages.columns.index(page)
    places = [pages.columns.index(c) for c in keep]

    def work(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                texts = [main_text(x or "", shared.value) for x in rows.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in places), pa.array(texts, pa.string())],
                                                 [*keep, text])

    from pyspark.sql import types as T
    return pages.mapInArrow(work, T.StructType([*(pages.schema[i] for i in places), T.StructField(text, T.StringType())]))
