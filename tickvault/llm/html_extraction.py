"""Main text of web pages by a graphical model over the document tree.

Every block element of a page is a node that is main text, boilerplate or a
container of both.  A node's tag, class words, text length and share of links
speak for one of the three; potentials between parent and child say how states
follow each other.  Messages go up the tree and down again (sum-product), which
gives each node's exact marginals.  Text whose node is more likely main text
than not is kept.

The potentials are learnt from the labelled pages of this package.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import id_and_text, map_arrow
from tickvault.llm.labelled_pages import LABELLED_PAGES
from tickvault.llm.text_words import slices

BOILERPLATE, CONTENT, MIXED = range(3)

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|keep|drop)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)
_NAME = re.compile(r"[A-Za-z]+")
#: Elements that only format text inside a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements whose content is no text of the page.
_HIDDEN = frozenset("script style noscript template svg math iframe object select textarea button title".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes when the end tag was left out.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}


class Node(NamedTuple):
    parent: int
    depth: int
    tag: str
    attributes: str


def _tags(page: str) -> list[re.Match]:
    """All tags and comments in order, without what scripts and style sheets hold."""
    out, at = [], 0
    while m := _TAG.search(page, at):
        out.append(m)
        at = m.end()
        if m[2] and not m[1] and m[2].lower() in ("script", "style"):  # raw text: only its own end tag ends it
            end = re.compile(f"</{m[2]}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
    return out


def _hidden_parts(tags: list[re.Match]) -> dict[int, int]:
    """Where hidden elements begin, and the tag before which each ends.

    One that is still open when a parent ends has no end tag of its own.  It hides the text up to the next tag that is
    more than formatting, so that a forgotten end tag does not hide what follows.
    """
    ends, stack, count = {}, [], Counter()
    for k, m in enumerate(tags):
        tag = (m[2] or "").lower()
        if not tag or tag in _INLINE or tag in _VOID:
            continue
        if not m[1]:
            if not (tag in _HIDDEN and m[3].endswith("/")):
                stack.append((tag, k))
                count[tag] += 1
        elif count[tag]:
            while True:
                opened, start = stack.pop()
                count[opened] -= 1
                if opened == tag:
                    break
            if tag in _HIDDEN:
                ends[start] = k
    return ends


def parse(page: str) -> tuple[list[Node], list[tuple[int, str, int]]]:
    """The block elements of a page, and its texts in order: node, text, characters inside links."""
    nodes, texts, stack = [Node(-1, 0, "", "")], [], [0]
    waiting, linked, in_link, at = [], 0, False, 0
    tags = _tags(page)
    ends = _hidden_parts(tags)
    hidden, hidden_until = None, 0

    def flush():
        nonlocal linked
        text = " ".join(html.unescape("".join(waiting)).split())
        if text:
            texts.append((stack[-1], text, linked))
        waiting.clear()
        linked = 0

    for k, m in enumerate(tags):
        tag = (m[2] or "").lower()
        if hidden:
            if k < hidden_until or not hidden_until and (not tag or tag in _INLINE or tag in ("option", "optgroup")):
                continue
            hidden, at = None, m.start()
        if m.start() > at:
            waiting.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if not tag:
            continue
        if tag == "br":
            waiting.append(" ")
        elif tag in _INLINE:
            if tag == "a":
                in_link = not m[1]
        elif tag in _HIDDEN:
            if not m[1] and not m[3].endswith("/"):
                hidden, hidden_until = tag, ends.get(k, len(tags) if tag in ("script", "style") else 0)
        elif tag in _VOID or tag == "head":  # what a head may hold is hidden by itself; all else belongs to the body
            flush()
        elif m[1]:
            flush()
            in_link = False
            open_tags = [nodes[k].tag for k in stack]
            if tag in open_tags:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
        else:
            flush()
            in_link = False
            closes = _CLOSES.get(tag, ()) if nodes[stack[-1]].tag != "p" else {"p", *_CLOSES.get(tag, ())}
            while nodes[stack[-1]].tag in closes:
                stack.pop()
            nodes.append(Node(stack[-1], len(stack), tag, m[3]))
            stack.append(len(nodes) - 1)
    if not hidden:
        waiting.append(page[at:])
    flush()
    return nodes, texts


def _features(nodes: list[Node], texts: list[tuple[int, str, int]]) -> list[list[str]]:
    """What speaks for a node's state."""
    size, linked = Counter(), Counter()
    for node, text, links in texts:
        size[node] += len(text)
        linked[node] += links
    out = []
    for k, node in enumerate(nodes):
        found = [f"tag {node.tag}"]
        if node.attributes:
            for m in _ATTRIBUTE.finditer(node.attributes):
                found += {f"name {w.lower()}" for w in _NAME.findall(m[2] or m[3] or m[4] or "")}
        if size[k]:
            found.append("long text" if size[k] >= 80 else "short text")
            if 2 * linked[k] > size[k]:
                found.append("links")
        out.append(found)
    return out


class TreeModel(NamedTuple):
    weights: dict[str, np.ndarray]  # feature -> log potential of each state
    follow: np.ndarray  # parent state, child state -> log potential
    root: np.ndarray


def train(pages: list[str]) -> TreeModel:
    """Count how features and states go together in labelled pages (attributes ``keep`` and ``drop``)."""
    seen, by_feature, follow, root = np.full(3, 1.0), {}, np.full((3, 3), 0.05), np.full(3, 0.1)
    for page in pages:
        nodes, texts = parse(page)
        state = [BOILERPLATE] * len(nodes)
        for k, node in enumerate(nodes[1:], 1):
            marks = {m[1].lower() for m in _ATTRIBUTE.finditer(node.attributes)}
            state[k] = CONTENT if "keep" in marks else BOILERPLATE if "drop" in marks else state[node.parent]
        for k in range(len(nodes) - 1, 0, -1):  # a boilerplate parent of main text is a container
            if state[k] != BOILERPLATE and state[nodes[k].parent] == BOILERPLATE:
                state[nodes[k].parent] = MIXED
        root[state[0]] += 1
        for k, found in enumerate(_features(nodes, texts)):
            seen[state[k]] += 1
            if k:
                follow[state[nodes[k].parent], state[k]] += 1
            for f in found:
                by_feature.setdefault(f, np.zeros(3))[state[k]] += 1
    share = seen / seen.sum()
    weights = {f: np.log((n + 0.5 * share) / (seen + 0.5)) for f, n in by_feature.items()}
    weights = {f: w - w.max() for f, w in weights.items()}
    return TreeModel(weights, np.log(follow / follow.sum(axis=1, keepdims=True)), np.log(root / root.sum()))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def marginals(model: TreeModel, local: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """State probabilities of all nodes of some trees; ``local`` holds each node's own log potentials."""
    levels = [np.flatnonzero(depth == d) for d in range(int(depth.max(initial=0)) + 1)]
    below, up = local.copy(), np.zeros_like(local)
    for nodes in levels[:0:-1]:
        up[nodes] = _log_sum(below[nodes][:, None, :] + model.follow, axis=2)
        np.add.at(below, parent[nodes], up[nodes])
    belief = below.copy()
    belief[levels[0]] += model.root
    for nodes in levels[1:]:
        rest = belief[parent[nodes]] - up[nodes]
        belief[nodes] += _log_sum(rest[:, :, None] + model.follow, axis=1)
    return np.exp(belief - _log_sum(belief, axis=1)[:, None])


def extract(model: TreeModel, pages: list[str]) -> list[list[str]]:
    """The main text blocks of each page, in order."""
    parsed = [parse(page) for page in pages]
    parent, depth, local, first = [], [], [], [0]
    for nodes, texts in parsed:
        parent += [max(n.parent, 0) + first[-1] for n in nodes]
        depth += [n.depth for n in nodes]
        for found in _features(nodes, texts):
            total = np.zeros(3)
            for f in found:
                if f in model.weights:
                    total = total + model.weights[f]
            local.append(total)
        first.append(len(parent))
    if not parent:
        return []
    keep = marginals(model, np.array(local), np.array(parent), np.array(depth))[:, CONTENT] > 0.5
    return [[text for node, text, _ in texts if keep[start + node]] for start, (_, texts) in zip(first, parsed)]


def _extract(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                blocks = extract(model.value, part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(blocks, pa.list_(pa.string()))], ["id", "blocks"])

    return run


def extract_main_text(
    spark: SparkSession, pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html", model: TreeModel | None = None
) -> DataFrame:
    """The main text of every page: ``id`` and ``blocks``, its paragraphs, headings and list items in page order.

    White space in a block is one blank and character references are decoded.  A null or empty page, or one that is all
    boilerplate, has no blocks; text outside all elements is no main text; repeated rows are read alike.
    """
    shared = spark.sparkContext.broadcast(model or train(LABELLED_PAGES))
    return map_arrow(id_and_text(pages, id_col, html_col), _extract(shared), ["id"], "blocks array<string>")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page: ``page_id, url, text`` (blocks joined by an empty line) ``, n_chars``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    found = extract_main_text(spark, pages.select(F.struct("page_id", "url").alias("page"), "html"), id_col="page")
    text = F.array_join("blocks", "\n\n")
    return found.select("id.page_id", "id.url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
