"""Labelled example pages, made from common layouts, for training the page classifier.

Every element carries ``data-main``: 1 if it belongs to the main text or holds it.
"""

from __future__ import annotations

import random
import re

#: Elements that hold boilerplate: tag and class.
BOILERPLATE = [
    *(("div", x) for x in ("ad", "advertisement", "promo-box", "sidebar", "widget related", "cookie-notice", "consent banner")),
    *(("div", x) for x in ("notice", "newsletter", "comment-list", "replies", "share", "social", "menu")),
    *(("aside", x) for x in ("", "sidebar", "sponsored")),
    *(("section", x) for x in ("related", "comments")),
    ("ol", "comments"),
    ("nav", "breadcrumb"),
    ("form", "search"),
]
#: Elements that hold a main text.
MAIN = [
    *(("article", x) for x in ("", "", "post")),
    *(("div", x) for x in ("content", "post-content", "entry", "article-body")),
    ("main", ""),
    ("section", "story"),
]
#: Classes that name boilerplate on elements that hold the whole page or the main text beside it.
MISLEADING = [
    *("has-sidebar", "no-sidebar", "right-sidebar", "with-sidebar layout", "content-sidebar-wrap", "sidebar-left main"),
    *("cookies-not-set", "cookie-consent-pending", "page-with-comments", "comments-open", "has-ads", "ad-free"),
    *("nav-open", "menu-closed", "sticky-header", "has-footer", "no-header", "newsletter-page", "social-enabled"),
]
_MAIN = re.compile(r"data-main=(\d)")


def _words(rng: random.Random, low: int, high: int) -> str:
    """Invented words; only their number and punctuation matter."""
    words = ["".join(rng.choices("aeionrstlmdu", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
    marks = [w + rng.choices(["", ",", "."], [12, 1, 1])[0] for w in words]
    return " ".join(marks).capitalize() + rng.choice([".", ".", ""])


def _element(tag: str, inside: str, main: int, name: str = "") -> str:
    return f"<{tag}{name and f' class="{name}"'} data-main={main}>{inside}</{tag}>"


def _links(rng: random.Random, name: str = "") -> str:
    items = (f'<li data-main=0><a href="/x">{_words(rng, 1, 4)}</a></li>' for _ in range(rng.randint(2, 12)))
    return _element("ul", "".join(items), 0, name)


def _boilerplate(rng: random.Random) -> str:
    """A part of a page that isn't its main text."""
    text = _element(rng.choice(["p", "div"]), _words(rng, 3, 40), 0)
    form = '<form data-main=0><label>Mail</label><input name="m"><button data-main=0>Send</button></form>'
    kind, name = rng.choice(BOILERPLATE)
    if "comment" in name or name == "replies":
        item = "li" if kind == "ol" else "div"
        said = "".join(_element(item, _element("p", _words(rng, 3, 60), 0), 0, rng.choice(["", "comment"])) for _ in range(rng.randint(1, 8)))
        return _element(kind, rng.choice(["", _element("h3", "Comments", 0)]) + said, 0, name)
    if kind == "nav" or name in ("menu", "share", "social"):
        return _element(kind, _links(rng), 0, name)
    return _element(kind, rng.choice([_words(rng, 3, 30), text, text + text, _links(rng), text + _links(rng), form]), 0, name)


def _main_blocks(rng: random.Random) -> str:
    """Headings, paragraphs, lists, quotes and tables of a main text, at times with boilerplate in between."""
    blocks = [_element(rng.choice(["h1", "h1", "h2"]), _words(rng, 1, 14), 1)] if rng.random() < 0.9 else []
    for _ in range(rng.choice([1, 2, 4, 8, 16])):
        kind = rng.random()
        if kind < 0.74:
            blocks.append(_element("p", _words(rng, *rng.choice([(1, 8), (10, 60), (40, 200)])), 1))
        elif kind < 0.82:
            blocks.append(_element(rng.choice(["h2", "h3"]), _words(rng, 1, 8), 1))
        elif kind < 0.88:
            items = "".join(_element("li", _words(rng, 2, 25), 1) for _ in range(rng.randint(2, 6)))
            blocks.append(_element(rng.choice(["ul", "ol"]), items, 1))
        elif kind < 0.91:
            blocks.append(_element(rng.choice(["blockquote", "pre", "figure"]), _words(rng, 5, 40), 1))
        elif kind < 0.93:
            row = "".join(_element("td", _words(rng, 1, 4), 1) for _ in range(3))
            blocks.append(_element("table", _element("tr", row, 1) * 3, 1))
        else:
            blocks.append(_boilerplate(rng))
    return "".join(blocks)


def example_page(rng: random.Random) -> str:
    """One page with a main text between menus, notices, adverts and the like."""
    main = _main_blocks(rng)
    if rng.random() < 0.3:
        main += _boilerplate(rng)
    tag, name = rng.choice(MAIN)
    main = _element(tag, main, 1, name)
    for _ in range(rng.choice([0, 0, 1, 2])):
        beside = _boilerplate(rng) if rng.random() < 0.4 else ""
        named = rng.choice(["", "page", "wrapper", "container", "row", rng.choice(MISLEADING), rng.choice(MISLEADING)])
        main = _element(rng.choice(["div", "main", "section"]), main + beside, 1, named)
    title = _element(rng.choice(["h1", "p", "div"]), _words(rng, 1, 10), 0)
    menu = _element("nav", _links(rng), 0) if rng.random() < 0.7 else _element("div", _links(rng), 0, rng.choice(["menu", "navbar"]))
    top = [_element("header", title + rng.choice(["", menu]), 0)] if rng.random() < 0.5 else []
    top += [menu] if rng.random() < 0.8 else []
    before = [_boilerplate(rng) for _ in range(rng.choice([0, 1, 1, 2]))]
    after = [_boilerplate(rng) for _ in range(rng.choice([0, 0, 1, 2]))]
    bottom = _element(*rng.choice([("footer", "&copy; " + _words(rng, 2, 30), 0), ("div", "&copy; " + _words(rng, 2, 30), 0, "footer")]))
    body = "".join([*top, *before, main, *after, bottom])
    # Some frameworks put one form around the whole page.
    body = _element("form", body, 1) if rng.random() < 0.15 else body
    return "<html data-main=1>" + _element("body", body, 1, rng.choice(["", "", rng.choice(MISLEADING)])) + "</html>"


def labels(source: str) -> list[int]:
    """The labels of a page's elements, in page order."""
    return [int(x) for x in _MAIN.findall(source)]
