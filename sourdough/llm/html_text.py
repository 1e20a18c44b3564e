"""Main text of web pages: flat text blocks, sorted into article and clutter by a small decision tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourdough.llm.batches import map_texts

#: Comments, declarations, scripts and styles with their content, and single tags; a tag cut off by the end counts.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<raw>script|style)\b[^>]*+(?:>.*?(?:</(?P=raw)[^>]*+(?:>|\Z)|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
#: Elements that run on within a block; all others start a new one.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(["article", "main"])
ARTICLE_END = re.compile("</article", re.IGNORECASE)
#: Elements and names of page parts that are not the article.
CLUTTER = frozenset("nav header footer aside form head button select textarea dialog menu noscript template iframe svg title label fieldset".split())
CLUTTER_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscri\w+|signup|login|menu"
    r"|nav\w*|breadcrumbs?|sidebar|widgets?|related|shar(?:e|ing)|social|comments?|disqus|repl(?:y|ies)|respond|footer|masthead|toolbar"
    r"|pagination|pager|search|contentinfo|complementary|copyright|legal|disclaimer)(?![a-z])",
    re.IGNORECASE,
)


@dataclass
class Block:
    """A run of text between block elements. ``place`` is 1 inside the article, -1 in clutter, 0 elsewhere."""

    place: int
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


@dataclass
class Wrapped:
    """An article or main element: where it starts, and where the parts around it start that are clutter only by name."""

    start: int
    wrappers: frozenset[int]


def blocks_of(html: str, frames: frozenset[int] = frozenset(), articles: dict[str, Wrapped] | None = None) -> list[Block]:
    """The page's text blocks in order, without empty ones.

    The names of the parts that start at ``frames`` don't count. ``articles`` receives the first article and main element
    outside of clutter elements.
    """
    # of each open part: name, place, start if it is clutter only by its name, and whether a clutter element holds it
    blocks, open_parts, links = [Block(0, False)], [("", 0, -1, False)], 0
    held = Counter()  # names of the open parts
    at = 0

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)
            if links:
                blocks[-1].linked += len(text.split())

    for tag in MARKUP.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag["end"] else 1
        if name == "br":
            add(" ")
        if name in INLINE or name in VOID:
            continue
        if tag["end"]:
            while held[name]:
                closed = open_parts.pop()[0]
                held[closed] -= 1
                if closed == name:
                    break
        else:
            if name == "body":
                del open_parts[1:]
                held.clear()
            if name != "p" and name not in HEADINGS:  # these are often left open and hold no parts of their own
                around = open_parts[-1][1]
                place = place_of(name, "" if tag.start() in frames else tag["rest"], around)
                named = place < 0 and place_of(name, tag["rest"], 1) < 0 <= place_of(name, "", 1)
                enclosed = open_parts[-1][3] or place_of(name, "", 1) < 0
                open_parts.append((name, place, tag.start() if named else -1, enclosed))
                held[name] += 1
                if articles is not None and name in ARTICLE and name not in articles and not enclosed:
                    articles[name] = Wrapped(tag.start(), frozenset(part[2] for part in open_parts if part[2] >= 0))
        blocks.append(Block(open_parts[-1][1], name in HEADINGS and not tag["end"]))
        if name == "p" and not tag["end"] and open_parts[-1][1] >= 0 and place_of(name, tag["rest"], 0) < 0:
            blocks[-1].place = -1
    add(html[at:])
    return [block for block in blocks if block.text()]


def count_words(blocks: list[Block]) -> int:
    return sum(len(block.text().split()) for block in blocks)


def page_blocks(html: str) -> list[Block]:
    """The page's text blocks, where a part that frames the main text isn't clutter by its name.

    Layout wrappers have names such as "has-sidebar". What holds the main element is a frame. What holds the page's first
    article is one if that article has more words than all that is outside of clutter; else it holds comments or teasers.
    """
    articles: dict[str, Wrapped] = {}
    blocks = blocks_of(html, articles=articles)
    frames = articles["main"].wrappers if "main" in articles else frozenset()
    if frames:
        blocks = blocks_of(html, frames)
    first = articles.get("article")
    if first and first.wrappers - frames:
        end = ARTICLE_END.search(html, first.start)
        article = blocks_of(html[first.start : end.start() if end else len(html)])
        if count_words(article) > count_words([block for block in blocks if block.place >= 0]):
            blocks = blocks_of(html, frames | first.wrappers)
    return blocks


def place_of(name: str, attributes: str, around: int) -> int:
    if name in ("html", "body"):
        return around
    if name in CLUTTER and not (name == "header" and around > 0):
        return -1
    if attributes and any(CLUTTER_NAMES.search(value) for value in NAMES.findall(attributes)):
        return -1
    return 1 if name in ARTICLE and around >= 0 else around


#: Labelled blocks: place (2 where the page has an article, but elsewhere), heading, words, share of linked words, then
#: words and share of linked words of the block before and after; last, whether the block belongs to the article.
LABELLED_BLOCKS = """
-1 0   3 1.0   0 0.0   3 1.0  0
-1 0   9 0.0   3 1.0  60 0.0  0
-1 0  40 0.0  80 0.0   0 0.0  0
-1 1   3 0.0   2 0.0  20 0.0  0
-1 0  90 0.1  50 0.0  70 0.0  0
-1 0  25 0.0  25 0.0  25 0.0  0
 1 1   6 0.0   9 0.0  60 0.0  1
 1 0  80 0.0   6 0.0  50 0.0  1
 1 0   2 0.0  70 0.0   2 0.0  1
 1 0   1 0.0   2 0.0   0 0.0  1
 1 0  30 0.2  60 0.0   4 0.0  1
 1 0   4 1.0  40 0.0  50 0.0  1
 1 0   3 0.0   3 0.0   9 0.0  1
 1 0  40 0.0  60 0.0   3 1.0  1
 1 0   6 0.0  50 0.0   8 1.0  1
 1 0  12 1.0  60 0.0   9 1.0  1
 1 0   3 1.0   3 1.0   3 1.0  1
 1 0  20 0.9  20 1.0  20 1.0  1
 1 1   4 0.0   3 1.0   2 1.0  1
 1 0   2 1.0   5 1.0  70 0.0  1
 2 0   9 0.0   3 1.0   6 0.0  0
 2 0  40 0.0   0 0.0   8 0.0  0
 2 0   3 1.0   3 1.0   3 1.0  0
 2 1   4 0.0   3 1.0  20 0.0  0
 2 0  70 0.0  60 0.0   5 0.0  0
 0 0  60 0.0  50 0.0  40 0.0  1
 0 0  45 0.1   5 0.0   0 0.0  1
 0 0  25 0.0   3 1.0  70 0.0  1
 0 0  14 0.0   0 0.0   0 0.0  1
 0 0  60 0.0  50 0.0   3 1.0  1
 0 0  20 0.0  40 0.0   2 1.0  1
 0 0  45 0.0   3 1.0   3 1.0  1
 0 0  25 0.1   9 1.0   9 1.0  1
 0 0  70 0.0   3 1.0  80 0.0  1
 0 0  18 0.0  90 0.0  30 0.0  1
 0 0   3 0.0  60 0.0   3 1.0  1
 0 0   4 0.0   3 1.0  60 0.0  1
 0 0   5 0.0  20 0.0  20 0.0  1
 0 1   1 0.0   3 1.0  18 0.0  1
 0 1   2 0.0   2 1.0  15 0.0  1
 0 0   3 1.0  60 0.0  60 0.0  0
 0 0   9 1.0  50 0.0   3 1.0  0
 0 0  20 1.0  70 0.0  20 0.0  0
 0 0   2 0.0   3 1.0   3 1.0  0
 0 0   6 0.0   4 0.0   5 1.0  0
 0 0   9 0.0   2 1.0   5 0.0  0
 0 0  30 0.9  20 1.0  20 1.0  0
 0 0   3 1.0   3 1.0   3 1.0  0
 0 0   2 1.0  60 0.0   2 1.0  0
 0 0  15 0.8   3 1.0  50 0.0  0
 0 1   5 0.0   3 1.0  60 0.0  1
 0 1   7 0.0  40 0.0  50 0.0  1
 0 1   3 0.0   3 1.0   2 1.0  0
 0 0   6 0.0  50 0.0  60 0.0  1
 0 0   4 0.0  30 0.0  25 0.0  1
 0 0   5 0.0   3 1.0   2 1.0  0
 0 0   7 0.0   2 1.0   4 1.0  0
"""


@dataclass
class Node:
    """A test of one feature, or an answer where ``feature`` is -1."""

    feature: int
    limit: float
    below: Node | None = None
    above: Node | None = None
    answer: bool = False

    def decide(self, rows: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(rows), self.answer)
        low = rows[:, self.feature] <= self.limit
        out = np.empty(len(rows), bool)
        out[low], out[~low] = self.below.decide(rows[low]), self.above.decide(rows[~low])
        return out


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> Node:
    """Split by the test that leaves the purest halves (Gini), until a part holds one label."""
    leaf = Node(-1, 0.0, answer=bool(labels.mean() >= 0.5))
    if depth == 0 or labels.min() == labels.max():
        return leaf
    tests = []
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            spread = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            tests.append((round(float(spread), 9), feature, float(limit)))
    if not tests:
        return leaf
    _, feature, limit = min(tests)
    low = rows[:, feature] <= limit
    return Node(feature, limit, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1))


def trained_tree(table: str = LABELLED_BLOCKS) -> Node:
    rows = np.array([line.split() for line in table.strip().splitlines()], float)
    return grow(with_neighbours(rows[:, :-1]), rows[:, -1])


def with_neighbours(rows: np.ndarray) -> np.ndarray:
    """Adds the number of unlinked words around each block."""
    around = rows[:, 4] * (1 - rows[:, 5]) + rows[:, 6] * (1 - rows[:, 7])
    return np.column_stack([rows, around])


def main_text(html: str, tree: Node) -> str:
    """The texts of the blocks that the tree takes for the article, joined by one space."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    texts = [block.text() for block in blocks]
    words = np.array([len(text.split()) for text in texts], float)
    linked = np.minimum(np.array([block.linked for block in blocks]) / words, 1)
    own = np.column_stack([words, linked])
    nothing = np.zeros((1, 2))
    place = np.array([block.place for block in blocks])
    if (place > 0).any():
        place = np.where(place == 0, 2, place)
    rows = np.column_stack([
        place, [block.heading for block in blocks], own, np.vstack([nothing, own[:-1]]), np.vstack([own[1:], nothing]),
    ])
    return " ".join(text for text, kept in zip(texts, tree.decide(with_neighbours(rows)), strict=True) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages(page_id, url, html)``.

    Each block has features of its own (words, share of linked words, heading, part of the page) and of its two
    neighbours; a decision tree trained on ``LABELLED_BLOCKS`` keeps or drops it. Broken markup is read as far as it
    goes. A null or empty page, or one without an article, has an empty text. Repeated rows are returned each; other
    columns are ignored.
    """
    tree = trained_tree()

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [main_text(html or "", tree) for html in batch.column("html").to_pylist()]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts}

    return map_texts(pages.select(F.col("page_id").cast("long"), "url", "html"), run, "page_id long, url string, text string", "html")
