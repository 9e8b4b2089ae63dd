"""Blocks of text of a web page, in page order, with the outline of the elements that hold them.

Markup is read in one pass and forgivingly: unclosed, misnested and cut-off elements are fine.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+"""
#: Comments, elements without markup inside, tags, and declarations; each is read to its end or that of the page.
_MARKUP = re.compile(
    rf"""<!--.*?(?:--!?>|\Z)|<(script|style|textarea|title|iframe|xmp)(?=[\s/>]){_ATTRIBUTES}(?:>|\Z).*?(?:</\1[^>]*(?:>|\Z)|\Z)"""
    rf"""|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.I | re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s"']+)""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements within a line of text; they neither end a block nor count in the outline.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base basefont br col embed frame hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
FURNITURE = frozenset("nav header footer aside form button select menu dialog noscript template svg canvas object audio video head".split())
#: The same by the words in an element's class, id or role.
FURNITURE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments commentlist consent contentinfo cookie cookies "
    "disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion "
    "reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
_LAYOUT_NAMES = frozenset("has with no without".split())
#: Elements of running text. All of one kind in a parent share a place in the outline, as their number varies from page to page.
PROSE = frozenset("p li dt dd tr td th h2 h3 h4 h5 h6 blockquote pre".split())
#: An element on the left ends an open one of those on the right, up to the nearest container.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Elements deeper than this, and children beyond this number, share the place of others.
MAX_DEPTH, MAX_CHILDREN = 40, 40


class Page(NamedTuple):
    """outline: parent and label of each element that may hold content, the root first. blocks: element and text."""

    outline: tuple[tuple[int, str], ...]
    blocks: list[tuple[int, str]]


class _Open(NamedTuple):
    tag: str
    place: int
    dropped: str  # why its text doesn't count: "tag", "name" or nothing
    article: bool


def _names(attributes: str) -> list[str]:
    return [part.lower() for value in _NAMES.findall(attributes) for part in _NAME_PART.findall(value)]


def read_page(html: str) -> Page:
    """The text blocks of a page outside menus, forms, comments and the like.

    White space inside a block is one space, and character references are decoded. If the page has
    article or main elements with text, only their blocks count.
    """
    outline, children = [(-1, "")], [[]]
    open_ = [_Open("", 0, "", False)]
    blocks: list[tuple[int, str, bool]] = []
    line: list[str] = []
    articles, tags = 0, Counter()  # tags that are open, so that only those are looked for

    def end_block() -> None:
        if line:
            text = " ".join(unescape("".join(line)).split())
            line.clear()
            if text:
                blocks.append((open_[-1].place, text, open_[-1].article))

    def close(first: int) -> None:
        tags.subtract(o.tag for o in open_[first:])
        del open_[first:]

    def place(parent: int, label: str, tag: str) -> int:
        siblings = children[parent]
        near = siblings if tag in PROSE or len(siblings) >= MAX_CHILDREN else ()
        for sibling in near:
            if outline[sibling][1] == label:
                return sibling
        if len(open_) > MAX_DEPTH or len(siblings) >= 2 * MAX_CHILDREN:
            return parent
        outline.append((parent, label))
        children.append([])
        siblings.append(len(outline) - 1)
        return len(outline) - 1

    at = 0
    for found in _MARKUP.finditer(html):
        if found.start() > at and not open_[-1].dropped:
            line.append(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if found[2]:
            if tags[tag]:
                end_block()
                close(next(i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag))
            continue
        names = _names(found[4]) if found[4] and tag not in ("html", "body") else []
        named = not FURNITURE_NAMES.isdisjoint(names) and _LAYOUT_NAMES.isdisjoint(names)
        if tag in VOID or tag in INLINE and not named:
            if tag in ("br", "hr"):
                end_block()
            continue
        end_block()
        if tag not in INLINE and open_[-1].tag == "p":
            close(len(open_) - 1)
        ended, container = _ENDS.get(tag, ((), ()))
        if any(tags[t] for t in ended):
            last = next(i for i in range(len(open_) - 1, 0, -1) if open_[i].tag in ended or open_[i].tag in container)
            if open_[last].tag in ended:
                close(last)
        above = open_[-1]
        dropped = above.dropped or ("tag" if tag in FURNITURE else "name" if named else "")
        main = tag in ("article", "main") and not named
        if main and above.dropped == "name" and not articles:  # the name was that of the page's layout
            dropped = ""
        if above.dropped and above.article and above.tag == "header" and re.fullmatch("h[1-6]", tag):  # an article's own title
            dropped = ""
        articles += main
        tags[tag] += 1
        label = tag if not names or main else f"{tag}.{names[0]}"
        open_.append(_Open(tag, above.place if dropped else place(above.place, label, tag), dropped, above.article or main and not dropped))
    if not open_[-1].dropped:
        line.append(html[at:])
    end_block()
    inside = any(article for _, _, article in blocks)
    return Page(tuple(outline), [(where, text) for where, text, article in blocks if article or not inside])
