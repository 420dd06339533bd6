"""Split an HTML page into DOM leaf blocks: runs of text uninterrupted by block-level tags.

The parser accepts any input and runs in linear time. As in a browser, open paragraphs, list items and cells are
implicitly closed by the next one, unmatched end tags are ignored, and an unclosed comment or script extends to the end
of the input.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

_MARKUP_RE = re.compile(
    r"""<(?: !--(?: -?> | .*?(?:--!?>|\Z) )
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
        | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup label legend li main menu nav ol option p pre section select summary svg table td th tr
    ul""".split()
)
# Class names commonly used for ads. An inline element with one of these classes is treated as a separate block.
AD_CLASS_NAMES = "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo"
INLINE_TAGS = frozenset({"a", "b", "em", "i", "ins", "small", "span", "strong"})
_CLASS_ATTR_RE = re.compile(r"""(?<![\w-])class\s*=\s*("[^"]*"|'[^']*'|\S+)""")
_AD_CLASS_RE = re.compile(
    rf"(?<![a-z0-9])(?:{AD_CLASS_NAMES.replace(' ', '|')})(?![a-z0-9])"
)
_CELL_TAGS = {"td", "th"}
# Maps a start tag to the open elements it implicitly closes, in addition to any open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    "tr": {"tr", *_CELL_TAGS},
    "li": {"li"},
    "option": {"option"},
}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: str
    parent: Element | None
    # Half-open range [start, end) of the indices of the blocks inside this element.
    start: int
    end: int = 0


@dataclass
class Block:
    text: str
    link_share: float
    element: Element


def _is_advert(attributes: str) -> bool:
    return any(map(_AD_CLASS_RE.search, _CLASS_ATTR_RE.findall(attributes.lower())))


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its block-level elements (root first, parents before children) and its non-blank blocks.

    In block text, character references are decoded and each run of whitespace is collapsed to a single space.
    """
    current = Element("", "", None, 0)
    elements, blocks, open_counts = [current], [], Counter()
    text_buffer, link_chars, link_parent = [], 0, None

    def close_element() -> None:
        nonlocal current, link_parent
        open_counts[current.tag] -= 1
        link_parent = None if link_parent is current else link_parent
        current.end, current = len(blocks), current.parent

    # Append a sentinel <hr> to flush the final block.
    tokens = iter(
        [
            *_MARKUP_RE.split(page.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")),
            None,
            "",
            "hr",
            "",
        ]
    )
    for text, _, closing_slash, tag, attributes in zip(
        tokens, tokens, tokens, tokens, tokens, strict=True
    ):
        if text:
            text_buffer.append(
                html.unescape(re.sub(r"&#0*(\d{9})\d+", r"&#\1", text))
                if "&" in text
                else text
            )
            link_chars += len(text_buffer[-1].strip()) if link_parent else 0
        tag = tag.lower() if tag else ""
        if tag == "a":
            link_parent = (
                current if not closing_slash and "href" in attributes.lower() else None
            )
        elif tag == "br":
            text_buffer.append(" ")
        is_inline_ad = tag in INLINE_TAGS and (
            open_counts[tag] or "=" in attributes and _is_advert(attributes)
        )
        if tag in BLOCK_TAGS or tag == "hr" or is_inline_ad:
            if text_buffer and (block_text := " ".join("".join(text_buffer).split())):
                blocks.append(
                    Block(block_text, min(1.0, link_chars / len(block_text)), current)
                )
            text_buffer, link_chars = [], 0
            if closing_slash and open_counts[tag]:
                while current.tag != tag:
                    close_element()
                close_element()
            elif not closing_slash and tag != "hr":
                while (
                    open_counts["p"]
                    and not is_inline_ad
                    or current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
                ):
                    close_element()
                current = Element(tag, attributes, current, len(blocks))
                elements.append(current)
                open_counts[tag] += 1
                if tag == "svg" and attributes.endswith("/"):
                    close_element()
    while current:
        close_element()
    return elements, blocks
