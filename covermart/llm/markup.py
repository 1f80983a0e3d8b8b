"""Fault-tolerant HTML parser that produces a balanced tree of block elements and text blocks."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from covermart.llm.wrappers import TEXT, Term, fold_repeats

# Block-level elements. All others are treated as inline, and only their text is kept.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header li main menu nav ol p pre section select summary table td th
    tr ul""".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
# Elements with optional end tags that each start tag implicitly closes. Any block tag closes a ``p``.
IMPLIED_ENDS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|template|iframe|svg)"
    rf"(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# ``unescape`` fails on numeric references with thousands of digits. Eight already exceed any code point.
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """The text between two block tags, and how many of its characters are inside links."""

    text: str
    linked: int


def tag_of(term: Term) -> str:
    return term.label.partition(".")[0]


def parse_page(html: str) -> tuple[Term, list[Block]]:
    """Parse HTML into a term tree with repeats folded, and the text blocks that its slots index into.

    Comments, scripts, styles and elements without text are dropped. Character references are decoded,
    and runs of whitespace within a block are collapsed to a single space.
    """
    parser = _PageParser()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            parser.add_tag(tag.lower(), bool(slash), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._open, self._tags = [Term("body")], ["body"]
        self._times_open = dict.fromkeys(BLOCK_TAGS, 0)
        self._blocks: list[Block] = []
        self._pending: list[str] = []
        self._linked = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        text = unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
        self._pending.append(text)
        if self._in_link:
            self._linked += len(text.strip())

    def add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_closing and "href" in attributes.lower()
        elif tag in BREAK_TAGS:
            self._end_block()
        elif tag in BLOCK_TAGS:
            self._end_block()
            if is_closing:
                self._end_element(tag)
            else:
                self._start_element(tag, attributes)

    def finish(self) -> tuple[Term, list[Block]]:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return Term("body", fold_repeats(self._open[0].children)), self._blocks

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._open[-1].children.append(Term(TEXT, seen=[len(self._blocks)]))
                self._blocks.append(Block(text, min(self._linked, len(text))))
            self._pending, self._linked = [], 0

    def _start_element(self, tag: str, attributes: str) -> None:
        while self._tags[-1] in IMPLIED_ENDS.get(tag, ("p",)):
            self._close()
        self._open.append(Term(_element_label(tag, attributes) if attributes else tag))
        self._tags.append(tag)
        self._times_open[tag] += 1

    def _end_element(self, tag: str) -> None:
        self._in_link = False
        if self._times_open[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        element = self._open.pop()
        if len(element.children) > 1:
            element.children = fold_repeats(element.children)
        if element.children:
            self._open[-1].children.append(element)
        self._times_open[self._tags[-1]] -= 1
        return self._tags.pop()


@lru_cache(maxsize=1024)
def _element_label(tag: str, attributes: str) -> str:
    """Build a label like ``div.ad.top`` from the tag and its class, id and role words, ignoring digits."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = {
        word.lower()
        for pattern in ("[A-Za-z]+", "[A-Z]?[a-z]+")
        for word in re.findall(pattern, names)
    }
    if "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", "")):
        words.add("hidden")
    return ".".join([tag, *sorted(words)])
