"""Read a web page as a tree of blocks and describe each block by numbers."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np

_END = r"(?![\w:-])"
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*"
# An element that isn't text, with elements of its kind inside it.
_WITHIN = rf"[^<]*+(?:(?:<(?!/?(?P=part){_END})|<(?P=part){_END}{_ATTRIBUTES}(?:(?<=/)>|>[^<]*+(?:<(?!/?(?P=part){_END})[^<]*+)*+</(?P=part)\s*>))[^<]*+)*+</(?P=part)\s*>"
#: Scripts, styles and text areas without an end tag run to the end of the page; of other skipped elements without one, only the tag goes.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea){_END}{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<svg{_END}{_ATTRIBUTES}(?<=/)>|<(?P<part>noscript|template|svg|iframe|title|select|button){_END}{_ATTRIBUTES}>(?:{_WITHIN})?|</?head{_END}{_ATTRIBUTES}>"
    rf"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{_ATTRIBUTES})>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
NAMES = re.compile(r"(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr circle ellipse line path polygon polyline rect use".split())
#: An opening tag ends an open one of its group.
ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PARAGRAPH_ENDING = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
TAGS = ("article main", "section", "div", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "nav menu", "aside", "header", "footer", "form fieldset", "table tr td th tbody")
#: Parts of names that page authors give to blocks, by what they tell of.
TOKENS = (
    "article content main post entry story body text", "comment reply discuss respond", "nav menu breadcrumb pagination toc", "sidebar aside widget related recommend",
    "ad ads advert sponsor promo banner", "footer copyright legal", "header masthead logo topbar", "cookie consent notice alert popup modal gdpr", "form subscribe newsletter login signup search",
    "share social tag meta author byline",
)
_TAG_GROUP = {tag: n for n, group in enumerate(TAGS) for tag in group.split()}
_TOKEN_GROUPS = [re.compile(r"(?:^|[^a-z])(?:" + "|".join(group.split()) + r")s?(?:$|[^a-z])") for group in TOKENS]


@dataclass(slots=True)
class Block:
    tag: str
    parent: int
    depth: int
    names: str
    place: int
    children: int = 0
    text: int = 0
    linked: int = 0
    stops: int = 0
    blocks: int = 1
    tags: list[str] = field(default_factory=list)


def read(html: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """The blocks of a page, parents first, and its text in order, in pieces with the number of the block they stand in."""
    blocks, pieces, opened, links = [Block("", -1, 0, "", 0)], [], [(0, "")], 0
    for token in TOKEN.finditer(html):
        tag = token["tag"]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                text = unescape(token[0])
                block = blocks[opened[-1][0]]
                size = len(text) - text.count(" ")
                block.text += size
                block.linked += size if links else 0
                block.stops += text.count(".") + text.count(",")
                pieces.append((opened[-1][0], text))
            continue
        tag = tag.lower()
        if tag in INLINE:
            links = max(0, links + (-1 if token["close"] else 1)) if tag == "a" else links
            continue
        pieces.append((opened[-1][0], " "))
        if tag in EMPTY:
            continue
        ends = {tag} if token["close"] else ENDING.get(tag, {"p"} if tag in PARAGRAPH_ENDING else ())
        at = len(opened) - 1
        while at and opened[at][1] not in ends and (token["close"] or opened[at][1] == "p" or opened[at][1] not in PARAGRAPH_ENDING):
            at -= 1
        if at and opened[at][1] in ends:
            del opened[at:]
            links = 0
        if not token["close"]:
            parent = opened[-1][0]
            names = " ".join(a or b or c for a, b, c in NAMES.findall(token["attributes"])).lower() if token["attributes"] else ""
            blocks.append(Block(tag, parent, blocks[parent].depth + 1, names, blocks[parent].children))
            blocks[parent].children += 1
            blocks[parent].tags.append(tag)
            opened.append((len(blocks) - 1, tag))
    return blocks, pieces


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: subtree densities, depth, siblings, and groups of tags and name tokens, its own and those above it."""
    for n in range(len(blocks) - 1, 0, -1):
        block, above = blocks[n], blocks[blocks[n].parent]
        above.text += block.text
        above.linked += block.linked
        above.stops += block.stops
        above.blocks += block.blocks
    whole, rows = max(1, blocks[0].text), np.zeros((len(blocks), 10 + 2 * (len(TAGS) + len(TOKENS))))
    half = 10 + len(TAGS) + len(TOKENS)
    for n, b in enumerate(blocks):
        row, above = rows[n], blocks[max(b.parent, 0)]
        row[:10] = (
            b.depth, np.log1p(b.text), b.text / whole, b.linked / max(1, b.text), b.stops / max(1, b.text), np.log1p(b.text / b.blocks),
            b.place, above.children, above.tags.count(b.tag) / max(1, above.children), b.text / max(1, above.text),
        )
        if b.tag in _TAG_GROUP:
            row[10 + _TAG_GROUP[b.tag]] = 1
        if b.names:
            row[10 + len(TAGS) : half] = [bool(group.search(b.names)) for group in _TOKEN_GROUPS]
        if b.parent >= 0:
            row[half:] = np.maximum(rows[b.parent][half:], rows[b.parent][10:half])
    return rows
