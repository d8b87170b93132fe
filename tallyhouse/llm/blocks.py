"""Text blocks of a web page and the places they stand at."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)",
    re.S,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data dfn del em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr "
    # Formulas stand in the sentence around them.
    "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded "
    "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
    "munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe noembed noframes xmp select svg".split())
# Elements that end when one of these begins beside them.
ENDS_BEFORE = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
KEEPS_P = INLINE | {"button", "object", "audio", "video", "map", "option"}


@dataclass
class Block:
    """Text between two block-level tags: its elements from the outside in, and how much of it is links."""

    path: tuple[tuple[str, ...], ...]
    text: str
    linked: float


def blocks(page: str | None) -> list[Block]:
    """The non-empty text blocks of a page, in page order, character references decoded and white space joined."""
    page = page or ""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append(Block(tuple(names for _, names in stack), text, min(1.0, linked / len(text))))
            parts.clear()
            linked = 0

    def leave(names: set[str], stop: frozenset[str] = frozenset()) -> None:
        """Ends the innermost open element of ``names``, unless one of ``stop`` is open inside it."""
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in names:
                close()
                del stack[k:]
                return
            if stack[k][0] in stop:
                return

    at, links = 0, 0
    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["end"]:
            if name == "a":
                links = 0
            elif name in INLINE:
                continue
            else:
                close()
                leave({name})
            continue
        if name == "a":
            links = 1
        if name == "br":
            parts.append(" ")
        if name in INLINE or name == "svg" and tag["attributes"].endswith("/"):
            continue
        close()
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in KEEPS_P:
            leave({"p"}, frozenset({"table", "td", "button", "object"}))
        if name in ENDS_BEFORE:
            leave(ENDS_BEFORE[name], frozenset({"ul", "ol", "dl", "table", "select"}))
        if name not in VOID:
            words = [name]
            for kind, value in _NAMES.findall(tag["attributes"]):
                words += [f"{kind[0].lower()}:{word}" for word in _WORD.findall(value.lower())]
            stack.append((name, tuple(words)))
    close()
    return found
