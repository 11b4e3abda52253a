"""HTML pages as trees of elements with text, and the numbers that describe each element."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|title)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr label".split()
)
#: Elements that end when one of their kind, or the named parent, opens or closes.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = frozenset("ul ol dl table".split())

TAG_GROUPS = (
    ("article", "main"),
    ("section", "div"),
    ("p", "blockquote", "pre"),
    ("h1", "h2", "h3", "h4", "h5", "h6"),
    ("ul", "ol", "li", "dl", "dt", "dd"),
    ("table", "tbody", "thead", "tr", "td", "th"),
    ("nav", "menu"),
    ("header",),
    ("footer",),
    ("aside",),
    ("form", "button", "input", "select", "fieldset", "dialog"),
    ("figure", "figcaption"),
    ("html", "body"),
)
#: Words in class, id and role that tell what an element is for.
ATTRIBUTE_GROUPS = tuple(
    re.compile(rf"(?:^|[^a-z])(?:{words})(?:[^a-z]|$)")
    for words in (
        "article|content|post|entry|main|story|body|text|page",
        "nav|navigation|navbar|menu|breadcrumbs?|pagination|toc",
        "header|masthead|banner|topbar|logo",
        "footer|copyright|legal|colophon",
        "sidebar|side|aside|related|recommended|widget|popular|complementary",
        "ads?|advert|adverts|advertisement|sponsor|sponsored|promo|promotion",
        "cookies?|consent|notice|alert|popup|modal|gdpr|newsletter|subscribe|signup",
        "comments?|reply|replies|respond|discussion|disqus",
        "share|sharing|social|follow|tags|meta|byline",
        "forms?|search|login",
    )
)


@dataclass
class Page:
    """Elements in page order; inline ones without a class, id or role belong to their parent."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    links: list[int] = field(default_factory=lambda: [0])
    #: Element, block and text of every piece; blocks are what block-level markup separates.
    pieces: list[tuple[int, int, str]] = field(default_factory=list)

    def text(self, kept: np.ndarray) -> str:
        """Text of the kept elements: blocks joined by an empty line, white space inside them by a space."""
        blocks: dict[int, list[str]] = {}
        for node, block, piece in self.pieces:
            if kept[node]:
                blocks.setdefault(block, []).append(piece)
        joined = (" ".join("".join(x).split()) for x in blocks.values())
        return "\n\n".join(x for x in joined if x)


def parse_page(source: str) -> Page:
    """Read markup as browsers do: unclosed elements end with their parent, stray end tags don't count."""
    page = Page()
    stack: list[tuple[str, int]] = [("html", 0)]
    block, at, in_link = 0, 0, 0

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            page.pieces.append((stack[-1][1], block, text))
            if in_link:
                page.links[stack[-1][1]] += len(text)

    def close(count: int) -> None:
        nonlocal in_link
        in_link -= sum(tag == "a" for tag, _ in stack[-count:]) if count else 0
        del stack[len(stack) - count :]

    def close_open(tags: set[str], until: frozenset[str]) -> None:
        for up, (tag, _) in enumerate(reversed(stack[1:]), 1):
            if tag in tags:
                close(up)
                return
            if tag in until:
                return

    for found in _MARKUP.finditer(source):
        add(source[at : found.start()])
        at = found.end()
        if found["tag"] is None:
            continue
        tag = found["tag"].lower()
        if tag not in INLINE:
            block += 1
        if found["end"]:
            up = next((i for i, (open_tag, _) in enumerate(reversed(stack[1:]), 1) if open_tag == tag), 0)
            close(up)
            continue
        if tag == "br":
            add(" ")
        if tag in VOID:
            continue
        if tag not in INLINE:
            close_open({"p"}, frozenset(("td", "th", "li", "button", "table", "object", "div", "section", "article")))
        if tag in SIBLINGS:
            close_open(SIBLINGS[tag], LISTS)
        named = _NAMED.findall(found["attributes"]) if found["attributes"] else []
        if tag in INLINE and not named:
            stack.append((tag, stack[-1][1]))
        else:
            page.tags.append(tag)
            page.names.append(" ".join("".join(x) for x in named).lower())
            page.parents.append(stack[-1][1])
            page.links.append(0)
            stack.append((tag, len(page.tags) - 1))
        in_link += tag == "a"
    add(source[at:])
    return page


FEATURES = len(TAG_GROUPS) + 2 * len(ATTRIBUTE_GROUPS) + 16
_TAG_GROUP = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group}


def describe(page: Page) -> np.ndarray:
    """A row of numbers per element: its tag and attribute words, those of its
    ancestors, text and link density of its subtree, depth, and place among siblings."""
    n = len(page.tags)
    parents = np.array(page.parents)
    own = np.zeros((n, 4))
    for node, _, piece in page.pieces:
        if not piece.isspace():
            own[node, 0] += len(piece)
            own[node, 1] += piece.count(" ")
            own[node, 2] += piece.count(".") + piece.count(",")
    own[:, 3] = page.links
    below = np.concatenate((own, np.ones((n, 1)), np.array([[t in ("p", "blockquote", "pre")] for t in page.tags], float)), axis=1)
    for node in range(n - 1, 0, -1):
        below[parents[node]] += below[node]
    chars, words, marks, links, nodes, paragraphs = below.T

    tags, names = np.zeros((n, len(TAG_GROUPS))), np.zeros((n, len(ATTRIBUTE_GROUPS)))
    depth, siblings, place = np.zeros(n), np.zeros(n), np.zeros(n)
    for node, (tag, name) in enumerate(zip(page.tags, page.names, strict=True)):
        if tag in _TAG_GROUP:
            tags[node, _TAG_GROUP[tag]] = 1
        if name:
            names[node] = [bool(group.search(name)) for group in ATTRIBUTE_GROUPS]
        if node:
            depth[node] = depth[parents[node]] + 1
            place[node] = siblings[parents[node]]
            siblings[parents[node]] += 1
    above = np.zeros_like(names)
    banned = np.zeros((n, 2))
    unwanted = tags[:, 6:11].any(axis=1)
    for node in range(1, n):
        up = parents[node]
        above[node] = np.maximum(above[up], names[up])
        banned[node] = np.maximum(banned[up], (unwanted[up], tags[up, 0]))
    among = siblings[parents]
    total = max(chars[0], 1)
    numbers = [
        np.log1p(chars),
        np.log1p(own[:, 0]),
        chars / total,
        chars / nodes,
        links / np.maximum(chars, 1),
        words / np.maximum(chars, 1),
        marks / np.maximum(words, 1),
        np.log1p(paragraphs),
        nodes,
        depth,
        among,
        place / np.maximum(among, 1),
        chars / np.maximum(chars[parents], 1),
        unwanted,
        banned[:, 0],
        banned[:, 1],
    ]
    return np.concatenate((tags, names, above, np.stack(numbers, axis=1)), axis=1)
