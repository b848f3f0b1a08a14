"""Extract the article text of web pages by scoring their element tree.

Every paragraph gives points for its length and its commas to the elements
around it, fewer the farther out they are.  The element with the most points,
after a discount for text inside links, holds the article; its siblings stay if
they are running text or have a fair share of its points.  Elements that their tag or name marks as something
else (menus, adverts, comments ...) take no part, nor do forms, except one that
the whole article lies in.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewlens.llm.batches import add_columns

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+>|[^>]*(?:>|\Z))""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_UNSHOWN = re.compile(r"display\s*:\s*none", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

#: Their content is not markup and never shown.
_RAW = {"script", "style", "template", "textarea", "title", "noscript", "iframe", "svg", "math", "object"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Never part of an article.
_ASIDE = {"nav", "footer", "aside", "button", "select", "menu", "dialog", "head", "label", "fieldset"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: Inline tags that reach into the next block until their own end tag.
_STYLES = {"a", "b", "big", "code", "em", "font", "i", "s", "small", "strike", "strong", "tt", "u"}
#: An open ``p`` ends where one of these begins.
_BLOCKS = {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre",
    "search", "section", "summary", "table", "ul",
}
#: An open one ends when another of its group begins.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_OWNER = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
#: A class, id or role that begins or ends with one of these marks other matter.
_OTHER = {
    "ad", "ads", "advert", "advertisement", "adverts", "advertising", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies",
    "copyright", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related",
    "recommended", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "topbar", "widget",
}
#: Names of a page's own header; those of an article's, like "post-header", hold its title.
_HEADER = {("header",), ("page", "header"), ("site", "header"), ("top", "header"), ("header", "top"), ("header", "bar")}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Roles of elements beside the article.
_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar", "navigation", "search", "status", "toolbar"}
#: Elements of running text; beside the best element they need no points to stay.
_TEXT = {*_HEADINGS, "p", "ul", "ol", "dl", "pre", "blockquote", "figure", "table"}
#: Other elements beside the best one stay if they have this share of its points.
_SIBLING_SHARE = 0.2
_COMMENTS = {"comment", "commentlist", "comments", "disqus", "replies", "reply", "respond"}
#: A name of only these words marks the article.
_CONTENT = {"article", "body", "content", "entry", "main", "post", "story", "text"}

#: Names that begin so, like "has-sidebar", tell about the surroundings.
_ABOUT = {"has", "is", "no", "with", "without"}


class _Element:
    __slots__ = ("children", "commas", "dropped", "linked", "links", "out", "own", "own_linked", "parent", "points", "size", "tag")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool = False, links: int = 0):
        self.tag, self.parent = tag, parent
        self.dropped, self.links = dropped, links  # links: those open around it
        self.out = dropped or parent is not None and parent.out
        self.children: list[_Element | str] = []
        self.points = 0.0
        self.size = self.linked = self.own = self.own_linked = self.commas = 0


def _dropped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or tag == "header" and not in_article:
        return True
    if not attributes.strip(" />") or tag in ("html", "body"):
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true" or _UNSHOWN.search(values.get("style", "")):
        return True
    if not _ROLES.isdisjoint(values.get("role", "").lower().split()):
        return True
    classes, ids = ([[w.lower() for w in _WORD.findall(n)] for n in values.get(key, "").split()] for key in ("class", "id"))
    if tag in _HEADINGS:
        ids = []  # what its section is about
    names = [n for n in (*classes, *ids) if n and n[0] not in _ABOUT]
    if any(n[0] in _COMMENTS or n[-1] in _COMMENTS for n in names):
        return True
    if tag in ("article", "main") or any(_CONTENT.issuperset(n) for n in names):
        return False  # such as "post-body", whatever else the layout adds
    if in_article:
        # Inside the article, ids mark places to link to, and names like "text-menu" tell how a paragraph looks.
        names = [n for n in classes if n and n[0] not in _ABOUT and (tag != "p" or len(n) == 1 or n[0] in _OTHER)]
    elif any(tuple(n) in _HEADER for n in names):
        return True
    return any(n[0] in _OTHER or n[-1] in _OTHER for n in names)


def _parse(page: str) -> _Element:
    """The tree of a page; inline tags leave only their text.

    Dropped elements begin and end by the same rules as all others, but their
    parents do not list them.
    """
    root = here = _Element("root", None)
    links = at = 0
    raw = ""
    opened: Counter[str] = Counter()

    def begin(tag: str, dropped: bool) -> None:
        nonlocal here, links
        child = _Element(tag, here, dropped, links)
        if not child.out:
            here.children.append(child)
        here, links = child, 0
        opened[tag] += 1

    def close(element: _Element) -> list[_Element]:
        """End this element and all inside it; returns those inside, the outermost first."""
        nonlocal here, links
        inside = []
        while here is not element.parent:
            opened[here.tag] -= 1
            inside.append(here)
            here = here.parent
        links = element.links if element.dropped else 0
        return inside[-2::-1]

    def nearest(tags: set[str]) -> _Element:
        """The innermost open element with one of these tags, or else the root."""
        node = here
        while node.parent and node.tag not in tags:
            node = node.parent
        return node

    def end_paragraph() -> None:
        styles: dict[str, bool] = {}
        for element in close(nearest({"p"})):
            if element.tag in _STYLES:
                styles.setdefault(element.tag, element.dropped)
        for tag, dropped in styles.items():
            begin(tag, dropped)

    def end_inline(tag: str) -> None:
        """End a dropped inline element; blocks that began inside it go on without it."""
        if tag in _STYLES or nearest({tag} | _BLOCKS | _OWNER.keys()).tag == tag:
            for element in close(nearest({tag})):
                if element.tag in _STYLES or element.tag not in _INLINE:
                    begin(element.tag, element.dropped)

    def text(piece: str) -> None:
        piece = html.unescape(piece)
        if piece:
            here.children.append(piece)
            length = len(piece) if piece.strip() else 0
            here.own += length
            here.commas += piece.count(",") + piece.count("，") + piece.count("、")
            here.own_linked += length if links else 0

    for m in _TOKEN.finditer(page):
        if raw:
            if m[1] and m[2].lower() == raw:
                raw, at = "", m.end()
            continue
        if not here.out and m.start() > at:
            text(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if not closing and tag in _BLOCKS and opened["p"]:
            end_paragraph()
        elif not closing and tag == "a" and opened["a"]:
            end_inline("a")
        if tag in _RAW:
            raw = "" if closing else tag
        elif tag in _EMPTY:
            if tag in ("br", "hr"):
                here.children.append(" ")
        elif tag in _INLINE and not opened[tag] and (closing or here.out or not _dropped(tag, m[3], True)):
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
        elif closing:
            if opened[tag] and tag in _INLINE:
                end_inline(tag)
            elif opened[tag]:
                close(nearest({tag}))
        elif tag != "form" or not opened["form"]:  # forms do not nest
            group = _SIBLINGS.get(tag, ())
            if any(opened[t] for t in group):
                node = nearest(group | _OWNER[tag])
                if node.tag in group:
                    close(node)
                    if tag == "tr" and here.tag == "tr":
                        close(here)
            begin(tag, _dropped(tag, m[3], opened["article"] + opened["main"] > 0))
    if not raw and not here.out:
        text(page[at:])
    return root


def _blocks(element: _Element, out: list[str]) -> list[str]:
    """Texts of the element's blocks in page order, white space made single."""
    todo: list[_Element | str] = [element]
    line: list[str] = []

    def end() -> None:
        words = " ".join("".join(line).split())
        if words:
            out.append(words)
        line.clear()

    while todo:
        item = todo.pop()
        if isinstance(item, str):
            line.append(item)
        elif item is _END:
            end()
        else:
            end()
            todo += [_END, *reversed(item.children)]
    end()
    return out


_END = _Element("end", None)


def _within(inner: _Element | None, outer: _Element) -> bool:
    while inner and inner is not outer:
        inner = inner.parent
    return inner is outer


def _scored(root: _Element) -> tuple[_Element, list[_Element]]:
    """The element with the most points, and all elements, parents first."""
    order, todo = [], [root]
    while todo:
        element = todo.pop()
        element.points, element.size, element.linked = 0.0, 0, element.own_linked
        order.append(element)
        todo += [c for c in element.children if isinstance(c, _Element)]
    for element in reversed(order):  # children come before their parents
        element.size += element.own
        if element.parent:
            element.parent.size += element.size
            element.parent.linked += element.linked
        if element.own >= 25:
            points = (1 + element.commas + min(element.own / 100, 3)) * (1 - min(1, element.linked / element.size))
            around, share = element.parent or element, 1.0
            while around and share > 0.2:
                around.points += points * share
                around, share = around.parent, share / 2
    return max(order, key=lambda e: e.points * (1 - e.linked / max(1, e.size))), order


def main_text(page: str) -> str:
    """The article text of a page; the whole visible text if nothing reads like an article."""
    root = _parse(page)
    best, order = _scored(root)
    while best.points > 0:
        holder: _Element | None = best
        while holder and holder.tag != "form":
            holder = holder.parent
        forms = [e for e in order if e.tag == "form" and e is not holder and e.children]
        if not forms:
            break
        for form in forms:
            form.children, form.own, form.own_linked, form.commas = [], 0, 0, 0
        best, order = _scored(root)
    if best.points <= 0:
        return " ".join(_blocks(root, []))
    named = [e for e in order if e.tag in ("article", "main")]
    # An element that says it is the article is taken whole if it holds the best one or most of its text.
    for article in sorted(named, key=lambda e: e.size):
        if _within(best, article) or _within(article, best) and 2 * article.size > best.size:
            return " ".join(_blocks(article, []))
    if not best.parent:
        return " ".join(_blocks(best, []))
    out: list[str] = []
    for sibling in best.parent.children:
        if isinstance(sibling, str):
            if sibling.strip():
                out.append(" ".join(sibling.split()))
        elif sibling is best or sibling.linked < 0.5 * sibling.size and (sibling.tag in _TEXT or sibling.points >= _SIBLING_SHARE * best.points):
            _blocks(sibling, out)
    return " ".join(out)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the article text of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order.  A null or empty
    page, or one that shows nothing, gives an empty text.  An existing column
    of the name is replaced, all others are kept.
    """

    def prepare():
        return lambda batch: [pa.array([main_text(p) if p else "" for p in batch.column(html_col).to_pylist()], pa.string())]

    return add_columns(pages, html_col, T.StructType([T.StructField(text_col, T.StringType())]), prepare)
