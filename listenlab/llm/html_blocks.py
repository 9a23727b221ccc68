"""Blocks of text in a web page, each with the tags around it."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

#: Tags inside a block; any other tag begins a new one.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
_HIDDEN = "script|style|template|noscript|textarea|select|svg|math|iframe|object|title"
#: What follows a tag's name. A quote opens a value only after an equals sign.
_ATTRIBUTES = (
    r"(?:[\s/]++|[^\s/>][^\s/>=]*+"
    r"(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)?+)*+"
)
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:svg|math)(?=[\s/>]){_ATTRIBUTES}(?<=/)>"
    rf"|<({_HIDDEN})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
#: Of deeper paths, so many of the outermost and of the innermost tags are kept for each block.
_PATH_ENDS = 16
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """`path` holds the tags around the text, outermost first, each with the words of its class,
    id and role; `linked` is the share of the text inside links."""

    text: str
    path: tuple[str, ...]
    linked: float


def blocks_of(page: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space as single
    spaces. Blocks without text are left out; tags that don't match are mended as they come."""
    found: list[Block] = []
    open_tags: list[tuple[str, str]] = []
    around: list[str] = []  # the names of those open tags that aren't inline
    count: Counter[str] = Counter()
    parts: list[tuple[str, bool]] = []

    def end(tag: str) -> None:
        """Close the innermost open `tag` and what is open inside it."""
        last = ""
        while last != tag:
            last, _ = open_tags.pop()
            count[last] -= 1
            if last not in INLINE:
                around.pop()

    def close() -> None:
        text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
        if text:
            size = sum(len(p) for p, _ in parts)
            path = tuple(around if len(around) <= 2 * _PATH_ENDS else around[:_PATH_ENDS] + around[-_PATH_ENDS:])
            found.append(Block(text, path, sum(len(p) for p, in_link in parts if in_link) / size))
        parts.clear()

    at, page = 0, page or ""
    for match in _TAG.finditer(page, 0, page.rfind(">") + 1):  # no tag is complete after that
        if match.start() > at:
            parts.append((page[at : match.start()], count["a"] > 0))
        at = match.end()
        if match[3] is None:
            continue
        tag = match[3].lower()
        if tag in INLINE:
            if tag == "br":
                parts.append((" ", False))
        else:
            close()
        if match[2]:
            if count[tag]:
                end(tag)
        elif tag not in VOID and not match[4].endswith("/"):
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                if _is_open_here(open_tags, tag):
                    end(tag)
            words = _WORD.findall(" ".join(_NAMES.findall(match[4])).lower()) if match[4] else []
            names = " ".join([tag, *words])
            open_tags.append((tag, names))
            count[tag] += 1
            if tag not in INLINE:
                around.append(names)
    if at < len(page):
        parts.append((page[at:], count["a"] > 0))
    close()
    return found


def _is_open_here(open_tags: list[tuple[str, str]], tag: str) -> bool:
    """Whether a new paragraph or item ends an open one of its kind: not if another element holds it."""
    for open_tag, _ in reversed(open_tags):
        if open_tag == tag:
            return True
        if open_tag not in INLINE and open_tag != "p":
            return False
    return False
