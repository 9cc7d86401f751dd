"""Reading HTML into elements with subtree hashes, and writing the text of what is left of them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import xxhash

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
    "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
# An opening tag ends an open element of these kinds, as long as none of the limits lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Never part of a text.
SILENT = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "audio", "video"}
# What sites put boxes of their own into articles with: a call to subscribe, a word about the author.
BOXES = {"details", "div", "fieldset", "figure", "section", "table"}
# Parts of a page around its article, by element, role, and words in class names and ids.
AROUND = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
AROUND_ROLES = {"navigation", "contentinfo", "complementary", "search", "banner", "dialog", "alert", "form"}
AROUND_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo", "related", "replies",
    "share", "sharing", "sidebar", "signup", "social", "sponsored", "subscribe", "toolbar", "widget",
}
# A class name that begins so tells what a wrapper holds ("has-sidebar", "content-sidebar-wrap"), not what it is.
LAYOUT_WORDS = {"content", "has", "no", "with", "without"}


def is_named_around(names: str) -> bool:
    """Whether one of an element's class names or ids says that it is a part around the article."""
    words = [re.findall("[a-z]+", name) for name in names.split()]
    return any(AROUND_WORDS.intersection(w) and w[0] not in LAYOUT_WORDS for w in words)


class Element:
    """An element with its content in order: strings and elements."""

    __slots__ = ("tag", "names", "named", "around", "is_main", "has_main", "has_title", "parts", "exact", "shape", "chars", "linked")

    def __init__(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.tag = tag
        self.names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
        role = (attributes.get("role") or "").lower()
        named = is_named_around(self.names) and tag not in ("html", "body")
        self.around = tag in AROUND or role in AROUND_ROLES
        self.named = named and not self.around  # around the article by its names only
        self.around |= named
        self.is_main = not self.around and (tag in ("article", "main") or role == "main")
        self.has_main = self.is_main
        self.has_title = tag == "h1"
        self.parts: list[str | Element] = []
        self.exact = self.shape = self.chars = self.linked = 0

    def close(self) -> None:
        """Work out the hashes and sizes from the content, once it is complete."""
        exact, shapes = [self.tag, self.names], {}
        for part in self.parts:
            if isinstance(part, str):
                text = " ".join(part.split())
                exact.append(text)
                self.chars += len(text)
            elif part.tag not in SILENT:
                exact.append(str(part.exact))
                shapes[part.shape] = None
                self.chars += part.chars
                self.linked += part.linked
                self.has_main |= part.has_main
                self.has_title |= part.has_title
        if self.tag == "a":
            self.linked = self.chars
        digest = lambda parts: xxhash.xxh64_intdigest("\0".join(parts).encode("utf-8", "replace")) - (1 << 63)
        self.exact = digest(exact)
        self.shape = digest([self.tag, self.names, *map(str, shapes)])

    @property
    def signature(self) -> int:
        """What recurs from page to page: menus and the like keep their shape, others their words as well."""
        return self.shape if self.around and not self.named else self.exact


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]

    def _end(self, depth: int) -> None:
        """Close all open elements from a depth on."""
        while len(self.open) > depth:
            done = self.open.pop()
            done.close()
            self.open[-1].parts.append(done)

    def _end_implied(self, ended: set[str], limits: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in ended:
                self._end(depth)
                return
            if tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_implied({"p"}, BLOCKS - {"p"} | {"td", "th"})
        if tag in IMPLIED_ENDS:
            self._end_implied(*IMPLIED_ENDS[tag])
        if tag == "body":
            self._end_implied({"head"}, set())
        element = Element(tag, dict(attrs))
        if tag in VOID:
            element.close()
            self.open[-1].parts.append(element)
        else:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._end(depth)
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def parse(html: str) -> Element:
    """The tree of a page. Broken markup never fails: open elements end with the page."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder._end(1)
    builder.root.close()
    return builder.root


def _elements(root: Element, inside_main: bool = False) -> Iterator[tuple[Element, bool]]:
    """All elements that may hold text, with whether they lie in the page's main element."""
    waiting = [(root, inside_main)]
    while waiting:
        element, inside = waiting.pop()
        yield element, inside
        for part in reversed(element.parts):
            if not isinstance(part, str) and part.tag not in SILENT:
                waiting.append((part, inside or element.is_main))


def is_prose(element: Element, inside_main: bool) -> bool:
    """Whether an element is text of the article: what the main element holds, unless most of it is links.

    Elements around the main one count as well.
    """
    return element.has_main or (inside_main and not element.around and 2 * element.linked < element.chars)


def is_template(element: Element, inside_main: bool, templates: set[int]) -> bool:
    """Whether an element recurs on the site and may go: paragraphs of an article stay, boxes inside it don't."""
    is_box = element.tag in BOXES and not element.has_main
    return element.signature in templates and (is_box or not is_prose(element, inside_main))


def signatures(root: Element) -> tuple[set[int], set[int], int]:
    """The signatures of a page's subtrees that are template if they recur, and what tells its article from others.

    The first set is of parts outside the article's text, which are template if many pages have them. The second is of
    boxes in that text, each less than half of it. Copies of an article share these too, so they are template only
    if they recur under many titles. The last value stands for the title, or for the whole article if it has none.
    """
    elements = list(_elements(root))
    outside = {e.signature for e, inside in elements if e.chars and e.tag not in ("html", "body") and not is_prose(e, inside)}
    main = max((e for e, _ in elements if e.is_main), key=lambda e: e.chars, default=root)
    boxes = {
        e.signature
        for e, inside in elements
        if e.tag in BOXES and not e.has_main and is_prose(e, inside) and 0 < 2 * e.chars < main.chars
    }
    title = next((e for e, _ in elements if e.tag == "h1"), main)
    return outside, boxes - outside, title.exact


def main_text(root: Element, templates: set[int]) -> str:
    """The article's blocks, with an empty line between them, without subtrees whose signature is in ``templates``.

    The article is what ``article`` elements hold, or else the ``main`` element, or else the whole page. Parts that
    are by their kind not text of an article go on any page, even on sites with too few pages to compare, and however
    long they are. One that only its name marks stays if it holds the page's title.
    """
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            blocks.append(text)

    wanted = {e.tag for e, _ in _elements(root) if e.is_main}
    scope = "article" if "article" in wanted else "main" if wanted else ""
    waiting: list[tuple[str | Element | None, bool, bool]] = [(root, not scope, False)]
    while waiting:
        part, reading, inside = waiting.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            if reading:
                line.append(part)
        elif part.tag in SILENT:
            continue
        elif part.around and (part.tag in ("nav", "footer", "aside") or not part.has_main) and not (part.named and part.has_title):
            continue
        elif part.tag == "header" and not inside and not part.has_main:
            continue
        elif is_template(part, inside, templates):
            continue
        else:
            starts = part.is_main and (part.tag == "article" or scope == "main")
            block = part.tag in BLOCKS
            if block:
                end_block()
                waiting.append((None, reading, inside))
            elif part.tag in ("br", "td", "th"):
                line.append(" ")
            for child in reversed(part.parts):
                waiting.append((child, reading or starts, inside or part.is_main))
    end_block()
    return "\n\n".join(blocks)
