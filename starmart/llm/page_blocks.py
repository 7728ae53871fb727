"""Blocks of text in web pages, with what surrounds them.

A block is the text between two block-level tags, without markup, scripts,
styles and comments. Inline tags don't cut it. Each element's path is kept as a
vector of hashed tag names and words of class, id and role, in which inner
elements weigh most. Time and memory grow with the length of a page, whatever is in it.
"""

from __future__ import annotations

import re
import zlib
from html import unescape
from typing import NamedTuple

import numpy as np

# Each name has two buckets, so that names which share one can still be told apart.
PATH_BUCKETS = 512
OUTER = np.float32(0.9)  # what an element counts for the elements in it

# Attributes: quotes hold a value only after an equals sign, and one that is not closed takes the rest of the page.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|))*+(?:>|\Z)"""
MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"
    rf"|<(script|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>]){ATTRIBUTES}(?:.*?</\1(?=[\s/>])[^>]*+>?|.*)"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s>]+)""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hgroup html ins label legend li main menu nav noscript ol option p pre search section select summary"
    " svg table tbody td template tfoot th thead tr ul".split()
)
BREAKS = frozenset(["hr", "input", "img", "video", "audio", "object", "embed"])  # they part blocks but hold none

# Open elements that end where one of these begins. A paragraph ends at any block.
ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"}}


class Block(NamedTuple):
    """A block's text, the number of its path, and how many of its characters are in links."""

    text: str
    path: int
    linked: int


class Paths:
    """Vectors of the paths met so far, by number. Number 0 is outside any element."""

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.vectors = [np.zeros(PATH_BUCKETS, np.float32)]

    def inside(self, outer: int, tag: str, attributes: str) -> int:
        key = outer, tag, attributes
        if key not in self.numbers:
            words = {word.lower() for value in NAMES.findall(attributes) for word in NAME_WORD.findall(value)} if "=" in attributes else ()
            vector = self.vectors[outer] * OUTER
            for word in (f"<{tag}>", *words):
                number = zlib.crc32(word.encode("utf-8", "replace"))
                vector[[number % PATH_BUCKETS, number // PATH_BUCKETS % PATH_BUCKETS]] = 1
            self.numbers[key] = len(self.vectors)
            self.vectors.append(vector)
        return self.numbers[key]


def cut_blocks(html: str, paths: Paths) -> list[Block]:
    """The blocks of a page in their order. White space in them is single spaces; blocks without text are left out."""
    blocks: list[Block] = []
    pieces: list[str] = []
    tags, numbers, opened = [""], [0], {}
    linked, in_link, end = 0, False, 0

    def finish() -> None:
        nonlocal linked
        text = "".join(pieces)
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            blocks.append(Block(text, numbers[-1], min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close() -> None:
        opened[tags.pop()] -= 1
        numbers.pop()

    for found in MARKUP.finditer(html):
        if found.start() > end:
            pieces.append(html[end : found.start()])
            if in_link:
                linked += found.start() - end
        end = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            if pieces:
                finish()
            if found[2]:
                while opened.get(tag) and tags[-1] != tag:
                    close()
                if opened.get(tag):
                    close()
            else:
                while tags[-1] == "p" or tags[-1] in ENDS.get(tag, ()):
                    close()
                numbers.append(paths.inside(numbers[-1], tag, found[4]))
                tags.append(tag)
                opened[tag] = opened.get(tag, 0) + 1
        elif tag == "a":
            in_link = not found[2]
        elif tag == "br":
            pieces.append(" ")
        elif tag in BREAKS and pieces:
            finish()
    pieces.append(html[end:])
    finish()
    return blocks
