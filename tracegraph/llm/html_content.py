"""Main text of web pages by a tree-structured graphical model over their block elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph.llm.words import slices

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|svg|math|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)

_INLINE = frozenset("a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr link meta param source track".split())
_CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
_LIST_SCOPE = frozenset("ul ol dl table select".split())

_BODY_TAGS = frozenset("article main".split())
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
_LIST_TAGS = frozenset("ul ol li".split())
_TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th dl dt dd".split())
_FRAME_TAGS = frozenset("nav footer header aside form menu dialog select fieldset head".split())

# Words for what surrounds an article, in class, id and role names.
_FRAME_WORD = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disclaimer|disqus|footer|gdpr|"
    r"header|login|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|recommend\w*|related|repl(?:y|ies)|"
    r"search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|tags?|toolbar|widgets?")

# Words that say how something is laid out, not what it is.
_LAYOUT_WORDS = frozenset("area articles bar block body bottom box buttons column container content form group icons inner item items "
                          "left links list main outer panel posts right row section slot stories top unit wrap wrapper".split())
_NAMES = re.compile(r"(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_LETTERS = re.compile(r"[a-z]+")


def is_framed(attributes: str) -> bool:
    """Whether a name among an element's attributes says that it surrounds the article.

    The last word that isn't about layout decides: ``comment-list`` holds
    comments, but ``search-and-rescue`` is no search. A label is one name.
    """
    for attribute, *values in _NAMES.findall(attributes):
        value = "".join(values).lower()
        for name in [value] if attribute.lower() == "aria-label" else value.split():
            words = _LETTERS.findall(name)
            while words and words[-1] in _LAYOUT_WORDS:
                words.pop()
            if words and _FRAME_WORD.fullmatch(words[-1]):
                return True
    return False

# Features of an element: one value of each group.
GROUPS = {"tag": 6, "name": 2, "length": 5, "links": 3, "stop": 2}
_FIRST = dict(zip(GROUPS, np.cumsum([0, *GROUPS.values()])))
N_FEATURES = sum(GROUPS.values())

# An element's label: around the content, part of the page's frame, or content.
WRAPPER, FRAME, CONTENT = range(3)

# What is assumed before any page is seen, as numbers of elements with each
# label. Tags: article or main, text, frame, list, table, other. Names: plain,
# frame-like. Own length: none, under 10, 100, 1000 characters, more. Share of
# the text in links: low, middle, high. End of a sentence: no, yes.
PRIOR_COUNTS = {
    "tag": [(0.1, 0.1, 10), (1, 20, 40), (0.1, 40, 0.1), (1, 30, 40), (5, 5, 40), (60, 30, 15)],
    "name": [(50, 30, 50), (0.1, 30, 0.1)],
    "length": [(40, 10, 30), (2, 10, 5), (2, 10, 10), (1, 5, 10), (1, 2, 10)],
    "links": [(20, 20, 40), (1, 10, 2), (1, 20, 1)],
    "stop": [(30, 20, 20), (1, 10, 20)],
}

# The same for a parent's label (row) and its child's.
PRIOR_PAIRS = [(20, 20, 10), (0.02, 100, 0.02), (0.02, 3, 60)]

# Log potential of the whole page: it holds content rather than being all frame.
ROOT = (0.0, -50.0, -5.0)

# Labelled pages count as so many elements of each label, however many there
# are: sites that all look alike must not drown what holds elsewhere.
LEARNED_ELEMENTS = 100


@dataclass
class Element:
    """A block element: its parent's place in the list, what is known of it, and its own runs of text."""

    parent: int
    tag: str
    framed: bool
    runs: list[list] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


def parse(page: str) -> list[Element]:
    """Block elements of a page in document order. Inline elements belong to the block around them."""
    elements = [Element(-1, "html", False)]
    stack, links, at, order = [0], 0, 0, 0
    fresh = True
    # How many elements of each tag are open, so that the stack is only searched for what it holds.
    opened = Counter()

    def close(depth: int) -> None:
        nonlocal links
        opened.subtract(elements[i].tag for i in stack[depth:])
        del stack[depth:]
        links = 0

    def add(text: str) -> None:
        nonlocal fresh, order
        if not text:
            return
        own = elements[stack[-1]]
        if fresh:
            own.runs.append([order, []])
            order, fresh = order + 1, False
        own.runs[-1][1].append(text)
        size = len(text) - text.count(" ")
        own.chars += size
        own.link_chars += size if links else 0

    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if token[2] else 1
            continue
        fresh = True
        if tag in _VOID or tag in ("br", "html", "body"):
            continue
        if token[2]:
            if opened[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if elements[stack[depth]].tag == tag))
            continue
        closes = {"p", tag} if tag in _CLOSED_BY_SAME else {"p"}
        if any(opened[t] for t in closes):
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = elements[stack[depth]].tag
                if open_tag in closes:
                    close(depth)
                    break
                if open_tag in _LIST_SCOPE:
                    break
        elements.append(Element(stack[-1], tag, "=" in token[4] and is_framed(token[4])))
        stack.append(len(elements) - 1)
        opened[tag] += 1
    add(page[at:])
    return elements


def features(element: Element) -> list[int]:
    """One feature number per group."""
    tag = element.tag
    kind = 0 if tag in _BODY_TAGS else 1 if tag in _TEXT_TAGS else 2 if tag in _FRAME_TAGS else 3 if tag in _LIST_TAGS else 4 if tag in _TABLE_TAGS else 5
    length = min(4, len(str(element.chars // 10)) if element.chars >= 10 else int(element.chars > 0))
    share = 0 if 3 * element.link_chars < element.chars else 1 if 3 * element.link_chars < 2 * element.chars else 2
    stop = any(text.rstrip()[-1:] in (".", "!", "?", "…", "。") for _, run in element.runs for text in run[-1:])
    return [_FIRST["tag"] + kind, _FIRST["name"] + element.framed, _FIRST["length"] + length,
            _FIRST["links"] + (share if element.chars else 0), _FIRST["stop"] + stop]


def labels(elements: list[Element]) -> list[int] | None:
    """Labels that a page's own markup gives, None without article or main.

    Content is what lies in those, except framed parts; what holds them is wrapper.
    """
    if not any(e.tag in _BODY_TAGS for e in elements):
        return None
    found = []
    for e in elements:
        inside = e.parent >= 0 and found[e.parent] == CONTENT or e.tag in _BODY_TAGS
        found.append(CONTENT if inside and not e.framed and e.tag not in _FRAME_TAGS else FRAME)
    for i in range(len(elements) - 1, 0, -1):
        if found[i] != FRAME and found[elements[i].parent] == FRAME:
            found[elements[i].parent] = WRAPPER
    return found


@dataclass
class TreeModel:
    """Log potentials: of each feature with each label, and of a parent's label (row) with a child's."""

    unary: np.ndarray
    pair: np.ndarray

    def marginals(self, parents: np.ndarray, unary: np.ndarray) -> np.ndarray:
        """Chance that each element is content, by sum-product messages up and then down the trees.

        ``parents`` holds the place of each element's parent, which precedes
        it, or -1; several pages may stand one after the other.
        """
        level = np.flatnonzero(parents < 0)
        levels = [level]
        order = np.argsort(parents, kind="stable")
        sorted_parents = parents[order]
        while len(level):
            low, high = np.searchsorted(sorted_parents, level), np.searchsorted(sorted_parents, level, side="right")
            sizes = high - low
            level = order[np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)]
            levels.append(level)
        beliefs, up = unary.copy(), np.zeros_like(unary)
        beliefs[levels[0]] += ROOT
        for level in levels[:0:-1]:
            up[level] = _log_sum(self.pair + beliefs[level][:, None, :])
            np.add.at(beliefs, parents[level], up[level])
        for level in levels[1:]:
            rest = beliefs[parents[level]] - up[level]
            beliefs[level] += _log_sum(self.pair.T + rest[:, None, :])
            beliefs[level] -= beliefs[level].max(1, keepdims=True)
        return np.exp(beliefs[:, CONTENT] - _log_sum(beliefs))


def _log_sum(x: np.ndarray) -> np.ndarray:
    most = x.max(-1, keepdims=True)
    return np.log(np.exp(x - most).sum(-1)) + most[..., 0]


def _count_batches(batches):
    counts = np.zeros((N_FEATURES + 3, 3), np.int64)
    for batch in batches:
        for page in batch.column("html"):
            elements = parse(page.as_py() or "")
            found = labels(elements)
            for element, label in zip(elements, found or []):
                counts[features(element), label] += 1
                if element.parent >= 0:
                    counts[N_FEATURES + found[element.parent], label] += 1
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts.ravel()[cells])], names=["cell", "n"])


def train(pages: DataFrame) -> TreeModel:
    """Estimate the potentials from all of ``pages`` (html) whose markup labels them, and from the prior counts."""
    counts = np.zeros((N_FEATURES + 3, 3))
    totals = (pages.select(F.col("html").cast("string").alias("html")).mapInArrow(_count_batches, "cell bigint, n bigint")
              .groupBy("cell").agg(F.sum("n").alias("n")))
    for cell, n in totals.collect():
        counts.flat[cell] = n

    unary = np.concatenate([_logs(np.array(PRIOR_COUNTS[group], float), counts[_FIRST[group] : _FIRST[group] + size], 0)
                            for group, size in GROUPS.items()])
    return TreeModel(unary, _logs(np.array(PRIOR_PAIRS, float), counts[N_FEATURES:], 1))


def _logs(prior: np.ndarray, counts: np.ndarray, axis: int) -> np.ndarray:
    mixed = prior + LEARNED_ELEMENTS * counts / np.maximum(1, counts.sum(axis, keepdims=True))
    return np.log(mixed / mixed.sum(axis, keepdims=True))


def main_texts(pages: list[str], model: TreeModel) -> list[str]:
    """The text of each page's content blocks, one line per block."""
    trees = [parse(page) for page in pages]
    bounds = np.cumsum([0] + [len(t) for t in trees])
    parents = np.array([e.parent + start if e.parent >= 0 else -1 for t, start in zip(trees, bounds) for e in t], int)
    unary = model.unary[np.array([features(e) for t in trees for e in t], int).reshape(-1, len(GROUPS))].sum(1)
    content = model.marginals(parents, unary) > 0.5
    out = []
    for tree, start in zip(trees, bounds):
        # A page without block elements is one block of text.
        runs = sorted((order, parts) for i, e in enumerate(tree) if content[start + i] or len(tree) == 1 for order, parts in e.runs)
        blocks = (" ".join(html.unescape("".join(parts)).split()) for _, parts in runs)
        out.append("\n".join(b for b in blocks if b))
    return out


def extract_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Main text of each of ``pages`` (page_id, url, html): page_id, url, text, one row per input row.

    The text is that of the blocks more likely content than not: character
    references decoded, white space inside a block turned into one space, one
    line per block, in page order. Null or empty html, and a page without
    content, give an empty text. Other columns of ``pages`` are not read.
    """
    def run(batches):
        for batch in slices(batches, "html"):
            texts = main_texts([x or "" for x in batch.column("html").to_pylist()], model)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
            .mapInArrow(run, "page_id bigint, url string, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of the pages table, with the model trained on the pages that mark their article."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages, train(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
