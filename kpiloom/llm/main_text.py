"""Main text of web pages by composite text density.

A page is read into a light element tree that forgives missing and misplaced
tags. Elements that say what they are (menus, footers, forms, adverts, notices,
reader comments and the like) are left out first, unless they are wrapped around
the article or most of the text. Each remaining element gets a
density: its characters for each tag, lowered as more of them are in links. The
element whose children's densities have the largest sum holds the article's
core. Its path up to the body gives a threshold, and every subtree that reaches
it belongs to the text, so articles in several sections stay whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e as EULER
from math import log

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A comment, a tag or a declaration. One that never ends takes the rest of the page, as in browsers.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
MARK = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PART = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
#: Elements that are never part of an article's text.
OUTSIDE = frozenset("head nav footer aside form script style noscript template iframe button select textarea input svg "
                    "dialog menu object canvas audio video title".split())
#: Words in class, id and role that mark page furniture, if the name has no others than these and those of LAYOUT.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice notices alert "
    "sidebar complementary comment comments disqus share sharing social related recommended newsletter subscribe popup "
    "modal dialog breadcrumb breadcrumbs menu nav navbar navigation search footer contentinfo widget pagination".split())
#: Words that say where or how an element is shown.
LAYOUT = frozenset(
    "area articles bar block bottom box button buttons column container desktop entries fixed form global group header icon "
    "icons inner item items left link links list main mobile outer page panel post posts primary recent right row secondary "
    "section signup site slot sticky top unit wrap wrapper".split())
#: Furniture that consists of links. Inside an article, an element of such a name with more text than links is part of it.
OF_LINKS = frozenset("menu nav navbar navigation breadcrumb breadcrumbs pagination related recommended search share sharing social".split())
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
    "ol p pre section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}


class Node:
    """An element with its parts in page order: texts and further elements."""

    __slots__ = ("tag", "parts", "up", "chars", "tags", "link_chars", "link_tags", "density", "total", "marked", "in_article")

    def __init__(self, tag: str, up: Node | None):
        self.tag, self.up, self.parts, self.marked = tag, up, [], frozenset()
        #: Whether an article or main element is around its parts.
        self.in_article = tag in ("article", "main") or up is not None and up.in_article


def _marks(tag: str, attributes: str, inside: Node) -> frozenset[str]:
    """The words in an element's tag, class, id and role that say that it is furniture."""
    if tag in ("html", "body", "main", "article"):
        return frozenset()
    if tag == "header":
        return frozenset() if inside.in_article else frozenset({"header"})
    furniture = FURNITURE if inside.in_article else FURNITURE | {"header", "masthead"}
    marks: set[str] = set()
    for m in MARK.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            words = {p.lower() for p in PART.findall(name)}
            if words <= furniture | LAYOUT:
                marks |= words & furniture
    return frozenset(marks)


def parse(html: str) -> Node:
    """The element tree of a page without elements that are never text; those marked as furniture are still in it."""
    root = here = Node("html", None)
    at, skipped = 0, []  # skipped: open elements inside furniture
    for m in iter(lambda: TOKEN.search(html, at), None):
        if m.start() > at and not skipped:
            here.parts.append(html[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if skipped:
                if tag in skipped:
                    while skipped.pop() != tag:
                        pass
                    continue
                if tag not in ("article", "main", "body", "html"):
                    continue
                skipped.clear()
            node = here
            while node is not None and node.tag != tag:
                node = node.up
            if node is not None and node.up is not None:
                here = node.up
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        closed = tag in VOID or m[3].endswith("/") and tag in ("svg", "path")
        if skipped:
            if not closed:
                skipped.append(tag)
            continue
        if tag in ENDS_PARAGRAPH or tag in SIBLINGS:
            ends, node = SIBLINGS.get(tag, {"p"}), here
            while node.up is not None and node.tag not in ends and (node.tag in INLINE or tag in SIBLINGS and node.tag == "p"):
                node = node.up
            if node.tag in ends and node.up is not None:
                here = node.up
        if tag in OUTSIDE:
            if not closed:
                skipped.append(tag)
            continue
        node = Node(tag, here)
        node.marked = _marks(tag, m[3], here)
        here.parts.append(node)
        if not closed:
            here = node
    if not skipped:
        here.parts.append(html[at:])
    return root


def _in_order(root: Node) -> list[Node]:
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        out.append(node)
        todo += [p for p in node.parts if isinstance(p, Node)]
    return out


def _unwrap(scope: Node, text: dict[int, int], articles: dict[int, int]) -> list[Node]:
    """Clear the marks of elements around the article or most of the text in ``scope``; returns its articles then in sight.

    Where only many elements together have most of the text, as when each block is a
    "widget", the marks of all that are marked like the largest are cleared.
    ``text`` has the characters outside links, and ``articles`` the number of article and main elements, of each element.
    """
    found, hidden, todo = [], [], [scope]
    unseen = 0
    while True:
        while todo:
            node = todo.pop()
            if node is not scope and node.tag in ("article", "main"):
                found.append(node)
            for p in node.parts:
                if isinstance(p, Node):
                    (hidden if p.marked else todo).append(p)
                    unseen += text[id(p)] if p.marked else 0
        if found or not hidden:
            return found
        wrapper = max(hidden, key=lambda n: (scope.tag not in ("article", "main") and articles[id(n)] > 0, text[id(n)]))
        if 2 * unseen <= text[id(scope)] and (scope.tag in ("article", "main") or not articles[id(wrapper)]):
            return found
        alone = articles[id(wrapper)] > 0 or 2 * text[id(wrapper)] > text[id(scope)]
        todo = [n for n in hidden if n is wrapper or not alone and n.marked == wrapper.marked]
        hidden = [n for n in hidden if n is not wrapper and (alone or n.marked != wrapper.marked)]
        unseen -= sum(text[id(n)] for n in todo)
        for n in todo:
            n.marked = frozenset()


def _without_furniture(root: Node) -> Node:
    """``root`` without the marked elements, except wrappers of the article or of most of the text."""
    nodes = _in_order(root)
    text, articles, chars = {}, {}, {}
    for n in reversed(nodes):
        below = [p for p in n.parts if isinstance(p, Node)]
        own = sum(len(" ".join(p.split())) for p in n.parts if isinstance(p, str))
        chars[id(n)] = own + sum(chars[id(p)] for p in below)
        text[id(n)] = 0 if n.tag == "a" else own + sum(text[id(p)] for p in below)
        if n.marked <= OF_LINKS and n.in_article and 2 * text[id(n)] > chars[id(n)]:
            n.marked = frozenset()
        articles[id(n)] = (n.tag in ("article", "main")) + sum(articles[id(p)] for p in below)
    todo = [root]
    while todo:
        todo += _unwrap(todo.pop(), text, articles)
    for n in nodes:
        n.parts = [p for p in n.parts if isinstance(p, str) or not p.marked]
    return root


def _measure(nodes: list[Node]) -> None:
    """Set every element's density and the sum of its children's densities. ``nodes`` has parents before children."""
    for n in reversed(nodes):
        below = [p for p in n.parts if isinstance(p, Node)]
        own = sum(len(" ".join(p.split())) for p in n.parts if isinstance(p, str))
        n.chars = own + sum(p.chars for p in below)
        n.tags = len(below) + sum(p.tags for p in below)
        n.link_chars = n.chars if n.tag == "a" else sum(p.link_chars for p in below)
        n.link_tags = sum(p.link_tags + (p.tag == "a") for p in below)
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for n in nodes:
        tags, links, link_tags = max(1, n.tags), max(1, n.link_chars), max(1, n.link_tags)
        base = log(n.chars / max(1, n.chars - n.link_chars) * n.link_chars + share * n.chars + EULER)
        n.density = n.chars / tags * max(0.0, log(max(1.0, n.chars / links * tags / link_tags)) / base) if n.chars else 0.0
    for n in nodes:
        n.total = sum(p.density for p in n.parts if isinstance(p, Node))


def _core(root: Node) -> Node:
    """``root`` with only the subtrees that belong to the article.

    An article element around the core is kept whole, with its linked headings and
    paragraphs. Beside the path to it, subtrees stay if they reach the path's
    threshold, and headings if text follows them.
    """
    nodes = _in_order(root)
    _measure(nodes)
    best = max(nodes, key=lambda n: n.total)
    path, threshold = [best], best.density
    while path[-1].up is not None:
        path.append(path[-1].up)
        threshold = min(threshold, path[-1].density)
    whole = next((i for i, n in enumerate(path) if n.tag == "article"), 0)
    for inner, node in zip(path[whole:], path[whole + 1:]):
        kept, follows = [], False
        for p in reversed(node.parts):
            dense = isinstance(p, str) or p is inner or p.chars > 0 and p.density >= threshold
            if dense or follows and p.tag in HEADINGS:
                kept.append(p)
            if not isinstance(p, str) or p.strip():
                follows = dense or follows and p.tag in HEADINGS
        node.parts = kept[::-1]
    return root


def main_text(html: str | None) -> str:
    """The article of a page: blocks of text with single spaces, joined by line ends. Null and empty pages give an empty text."""
    if not html:
        return ""
    blocks: list[list[str]] = [[]]
    todo: list = [_core(_without_furniture(parse(html)))]
    while todo:
        part = todo.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif part.tag in INLINE:
            todo += part.parts[::-1]
        else:
            blocks.append([])
            todo += [None, *part.parts[::-1]]
    lines = (" ".join(unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def page_text(html: Column) -> Column:
    """Main text of an html column."""
    @F.pandas_udf("string")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in parts:
            yield pages.map(main_text)

    return run(html)
