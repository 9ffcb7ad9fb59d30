"""Web pages as a sequence of text blocks with the elements around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_BLOCK = frozenset("""address article aside blockquote body button center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre
search section select summary table tbody td tfoot th thead tr ul""".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head script style noscript template title textarea select svg math object iframe canvas audio video".split())
# An open element of the first kind ends where one of the second begins.
_ENDS = {"p": _BLOCK, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
         "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
         "option": frozenset(["option"]), "head": frozenset(["body"])}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+)>|<[!?][^>]*+>", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+")


@dataclass
class Block:
    """A run of text without block-level markup inside; ``path`` has the elements around it, outermost first."""

    text: str
    path: tuple[str, ...]
    linked: float


def _element(tag: str, rest: str) -> str:
    """A tag with the words of its class, id and role, such as ``div side bar``."""
    words = [w.lower().rstrip("s") for value in _NAMES.findall(rest) for w in _WORD.findall(value)] if "=" in rest else []
    return " ".join([tag, *words])


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, references decoded and white space turned into single spaces.

    Comments, scripts, styles and other content that is not shown are left out. Missing end tags are
    supplied where HTML lets them be left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[tuple[str, bool]] = []

    def close() -> None:
        text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
        if text:
            size = sum(len(t) for t, _ in parts)
            blocks.append(Block(text, tuple(e for _, e in stack), sum(len(t) for t, link in parts if link) / size))
        parts.clear()

    def add(text: str) -> None:
        if text and not any(tag in _UNSEEN for tag, _ in stack):
            parts.append((text, any(tag == "a" for tag, _ in stack)))

    at = 0
    for found in _MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append((" ", False))
        if tag in _BLOCK:
            close()
        if found["end"]:
            open_at = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), None)
            if open_at is not None and (tag in _BLOCK or not any(t in _BLOCK for t, _ in stack[open_at:])):
                del stack[open_at:]
        elif tag not in _EMPTY:
            for i in reversed(range(len(stack))):
                if tag in _ENDS.get(stack[i][0], ()):
                    del stack[i:]
                    break
                if stack[i][0] in _BLOCK and stack[i][0] not in _ENDS:
                    break
            if not found["rest"].endswith("/") or tag in _BLOCK:
                stack.append((tag, _element(tag, found["rest"])))
    add(page[at:])
    close()
    return blocks
