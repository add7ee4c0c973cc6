"""Main text of web pages by maximum-scoring subsequence.

A page is read once as a sequence of words and tags. Words score by where they stand:
weights learned from labelled pages say how much each enclosing element, class or role
speaks for main text or against it. Tags always score negative, since menus and lists of
links have many of them for few words. The contiguous run of blocks with the highest sum
is the content region, found in one pass.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from trafficlens.llm.labelled_pages import PAGES
from trafficlens.llm.words import map_texts

COMMENT = r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
ATTRIBUTES = r"""[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+(?=>)|[^>]*+"""
TOKEN = re.compile(rf"{COMMENT}|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})>", re.S)
LABELS = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
MAIN_OR_OTHER = re.compile(r'data-label="(\w+)"')

#: Elements whose content is never text of the page.
SKIPPED = {"script", "style", "title", "noscript", "template", "textarea", "select", "option", "button", "svg",
           "iframe", "object", "canvas", "head"}
#: Elements that a page nests; what they are and how they are labelled counts for all text inside.
CONTAINERS = {"html", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form",
              "ul", "ol", "dl", "table", "figure", "blockquote", "fieldset", "details", "dialog", "menu", "address"}
#: Elements inside a line; they don't end a block of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}


#: Weight below which an element's content is taken for something other than main text, and
#: weight from which an element is taken for the one that holds the main text.
AGAINST, FOR = -1.0, 1.0
#: Containers that are part of a text rather than around it.
WITHIN_TEXT = {"ul", "ol", "dl", "table", "figure", "blockquote"}


@dataclass
class Block:
    """Text between two block-level tags, with the elements that enclose it."""

    text: str
    elements: tuple[frozenset[str], ...]
    containers: tuple[int, ...]
    label: str
    tags: int

    def __post_init__(self):
        self.words = self.text.count(" ") + 1


@dataclass
class Container:
    tag: str
    number: int
    features: frozenset[str]
    label: str


@lru_cache(10_000)
def _features(tag: str, attributes: str) -> frozenset[str]:
    """An element's name and the words of its class, id and role."""
    if tag in ("html", "body"):  # their classes describe the page, not its parts
        return frozenset({tag})
    words = {w for _, value in LABELS.findall(attributes) for w in re.findall(r"[a-z]+", value.lower())}
    return frozenset({tag} | {f".{w}" for w in words})


def read_blocks(page: str) -> Iterator[Block]:
    """Cut a page into blocks of text, in page order.

    Unclosed elements end with the container around them; closing tags without an
    opening one are ignored.
    """
    stack: list[Container] = []
    parts: list[str] = []
    opened = position = tags = 0
    while True:
        token = TOKEN.search(page, position)
        parts.append(page[position:token.start() if token else len(page)])
        position = token.end() if token else len(page)
        tag = (token["tag"] or "").lower() if token else ""
        if token and (not tag or tag in INLINE):
            tags += bool(tag)
            continue
        text = " ".join(html.unescape("".join(parts)).split())
        parts = []
        if text:
            yield Block(text, tuple(c.features for c in stack), tuple(c.number for c in stack),
                        next((c.label for c in reversed(stack) if c.label), ""), tags)
            tags = 0
        if not token:
            return
        tags += 1
        closing, attributes = bool(token["close"]), token["attributes"]
        if tag in SKIPPED and not closing and not attributes.endswith("/"):
            end = _end_of(tag, page, position)
            position = end
        elif tag in CONTAINERS and not closing:
            opened += 1
            label = MAIN_OR_OTHER.search(attributes)
            stack.append(Container(tag, opened, _features(tag, attributes), label[1] if label else ""))
        elif tag in CONTAINERS and any(c.tag == tag for c in stack):
            while stack.pop().tag != tag:
                pass


def _end_of(tag: str, page: str, position: int) -> int:
    """Where an element ends whose content is skipped; a head also ends where a body begins."""
    pattern = r"</head\s*>|(?=<body[\s>])" if tag == "head" else rf"</{tag}\s*>"
    end = re.compile(pattern, re.I).search(page, position)
    return end.end() if end else len(page)


@dataclass(frozen=True)
class Weights:
    features: dict[str, float]
    tag: float

    def place(self, elements: tuple[frozenset[str], ...]) -> float:
        """How much the elements around a word speak for main text.

        An element clearly against it decides for all text inside, since main text holds
        adverts and notices but hardly ever lies in them. Else words score positive.
        """
        each = [sum(self.features.get(f, 0.0) for f in element) for element in elements]
        worst = min(each, default=0.0)
        return worst if worst < AGAINST else 1.0 + sum(v for v in each if v > 0)

    def places(self, blocks: list[Block]) -> list[float]:
        """``place`` of every block; where a page names its main text, other words speak against it.

        So headers and comments stay out whatever they are called, if only the article is marked.
        """
        found = {e: self.place(e) for e in {b.elements for b in blocks}}
        named = {e for e, value in found.items() if value > 0 and any(
            not element & WITHIN_TEXT and sum(self.features.get(f, 0.0) for f in element) >= FOR for element in e)}
        return [-1.0 if named and b.elements not in named else found[b.elements] for b in blocks]


def learn_weights(pages: Iterable[str]) -> Weights:
    """Weights from pages whose main text is marked with ``data-label``.

    A feature weighs the logarithm of how much more often words of main text have it
    than other words. A tag costs a tenth of the words between two tags outside it.
    """
    words, tags, seen = Counter(), Counter(), {"main": Counter(), "other": Counter()}
    for page in pages:
        for block in read_blocks(page):
            label = block.label or "other"
            words[label] += block.words
            tags[label] += block.tags
            seen[label].update({f: block.words for f in frozenset().union(*block.elements)})
    share = lambda f, label: (seen[label][f] + 0.5) / (words[label] + 1)
    return Weights({f: math.log(share(f, "main") / share(f, "other")) for f in {*seen["main"], *seen["other"]}},
                   -0.1 * words["other"] / max(1, tags["other"]))


@cache
def default_weights() -> Weights:
    return learn_weights(PAGES)


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and last index of the contiguous run with the highest sum; (0, -1) if none is positive."""
    best, first, last, total, start = 0.0, 0, -1, 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, first, last = total, start, i
    return first, last


def extract_main_text(page: str | None, weights: Weights | None = None) -> str:
    """The main text of one page: its blocks joined by one space; empty if it has none."""
    weights = weights or default_weights()
    blocks = list(read_blocks(page or ""))
    place = weights.places(blocks)
    first, last = best_region([b.words * math.tanh(p) + weights.tag * b.tags for b, p in zip(blocks, place)])
    if last < first:
        if not any(p > 0 for p in place):
            return ""
        first, last = 0, len(blocks) - 1  # only short lines, each outweighed by its tags
    # Short blocks at the region's ends can cost more in tags than they have words, so
    # the region grows to the whole container that holds it.
    shared = [a for a, b in zip(blocks[first].containers, blocks[last].containers) if a == b]
    inside = [i for i, b in enumerate(blocks) if place[i] > 0 and (not shared or shared[-1] in b.containers)]
    first, last = min(first, *inside), max(last, *inside)
    return " ".join(b.text for b, p in zip(blocks[first:last + 1], place[first:last + 1]) if p > 0)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every row.

    A null or empty page has an empty text. All columns but ``html`` are kept; a column
    ``text`` of the input is replaced.
    """
    return map_texts(pages, "text string",
                     lambda found: [pa.array([extract_main_text(t.decode("utf-8", "replace")) for t in found])],
                     text="html", keep_text=False)
