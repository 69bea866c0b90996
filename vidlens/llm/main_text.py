"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the
share of its text that lies in links. Articles are elements whose children are
dense, so the subtree with the largest sum of child densities is the main text,
together with those outside it that are as dense as the path from it to the body.
Titles, leads and single paragraphs have few characters a tag, so beside the main
text headings and paragraphs count without regard to their density.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from vidlens.llm.text_batches import with_text_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold the article's text.
NEVER = frozenset("head title script style noscript template nav footer aside iframe svg button select textarea object "
                  "dialog menu canvas video audio map".split())
# What a head may hold; anything else begins the body.
HEAD = frozenset("base link meta noscript script style template title".split())
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
# Words in class, id or role that mark menus, notices, adverts and comments, but not "has-sidebar" or "no-comments".
NOISE = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|overlay|menu|nav|"
    r"navbar|navigation|breadcrumbs?|pagination|pager|sidebar|widget|footer|masthead|toolbar|"
    r"(?P<readers>comments?|respond|replies|disqus)|related|recommended|share|sharing|social|newsletter|subscribe|signup|login|search|skip|complementary|"
    r"contentinfo)(?:$|[\s_-])", re.IGNORECASE)
ARTICLE = ("article", "main")
WRAPPER_SHARE = 0.8  # a marked element with so much of a page's text is a wrapper of the page


class Element:
    """A node of the page tree; ``items`` holds texts and elements in page order."""

    __slots__ = ("tag", "parent", "items", "skip", "marked", "readers", "story", "chars", "prose", "tags", "link_chars",
                 "link_tags", "density", "dense_sum")

    def __init__(self, tag: str, parent: Element | None, skip: bool = False, marked: bool = False, readers: bool = False):
        self.tag, self.parent, self.items = tag, parent, []
        self.skip = skip or parent is not None and parent.skip
        self.marked, self.readers, self.story = marked, readers, False
        self.chars = self.prose = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.dense_sum = 0.0

    def children(self) -> list[Element]:
        return [x for x in self.items if isinstance(x, Element) and not x.skip]


class PageTree(HTMLParser):
    """Tolerant tree builder: unclosed paragraphs and inline tags end where a new block begins."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements: list[Element] = [self.root]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.at.tag == "head" and tag not in HEAD:
            self.leave_head()
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.close_paragraph()
        if tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
            self.close_same(tag)
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        header = tag == "header" and not self.inside(ARTICLE)
        noise = NOISE.search(marks) if marks else None
        node = Element(tag, self.at, tag in NEVER or hidden or header, tag == "form" or noise is not None,
                       noise is not None and noise["readers"] is not None)
        self.at.items.append(node)
        self.elements.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent is not None and node.tag != tag:
            if tag in INLINE and node.tag not in INLINE:
                return  # the inline element ended with its block
            node = node.parent
        if node.parent is not None:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and not data.isspace():
            self.leave_head()
        self.at.items.append(data)

    def leave_head(self) -> None:
        """End a head that the page doesn't close."""
        node = self.at
        while node is not None and node.tag != "head":
            node = node.parent
        if node is not None:
            self.at = node.parent

    def inside(self, tags: tuple) -> bool:
        node = self.at
        while node is not None and node.tag not in tags:
            node = node.parent
        return node is not None

    def close_paragraph(self) -> None:
        node = self.at
        while node.tag in INLINE:
            node = node.parent
        if node.tag == "p":
            self.at = node.parent

    def close_same(self, tag: str) -> None:
        node = self.at
        while node.parent is not None and node.tag not in (tag, "ul", "ol", "dl", "table", "select", "tbody"):
            node = node.parent
        if node.tag == tag:
            self.at = node.parent


def leave_out_marked(tree: PageTree) -> None:
    """Skip elements marked as menus, notices, adverts, forms or comments, unless they wrap the page's own text.

    A wrapper holds an article that isn't marked itself or, on pages without one,
    paragraphs with nearly all text of the page. Comments are never a wrapper by length.
    """
    for node in reversed(tree.elements):  # children before parents
        if not node.skip:
            below = node.children()
            node.chars = sum(len(x.strip()) for x in node.items if isinstance(x, str)) + sum(x.chars for x in below)
            node.prose = node.chars if node.tag in PROSE else sum(x.prose for x in below)
            node.story = node.tag in ARTICLE and not node.marked or any(x.story for x in below)
    root = tree.root
    for node in tree.elements[1:]:
        wraps = node.story or not (root.story or node.readers) and node.prose >= WRAPPER_SHARE * root.chars
        node.skip = node.skip or node.parent.skip or node.marked and node.tag not in ARTICLE and not wraps


def weigh(tree: PageTree) -> None:
    """Densities of all elements, children before parents."""
    for node in reversed(tree.elements):
        if node.skip:
            continue
        own = sum(len(x.strip()) for x in node.items if isinstance(x, str))
        below = node.children()
        node.chars = own + sum(x.chars for x in below)
        node.prose = node.chars if node.tag in PROSE else sum(x.prose for x in below)
        node.tags = len(below) + sum(x.tags for x in below)
        node.link_chars = node.chars if node.tag == "a" else sum(x.link_chars for x in below)
        node.link_tags = sum(x.link_tags + (x.tag == "a") for x in below)
    all_chars = max(1, tree.root.chars)
    all_links = tree.root.link_chars / all_chars
    for node in reversed(tree.elements):
        if node.skip or not node.chars:
            continue
        chars, links, tags = node.chars, max(1, node.link_chars), max(1, node.tags)
        base = math.log(chars * links / max(1, chars - node.link_chars) + all_links * chars + math.e)
        node.density = chars / tags * max(0.0, math.log(chars * tags / (links * max(1, node.link_tags))) / math.log(base + 1))
        node.dense_sum = sum(x.density for x in node.children()) or node.density


def main_elements(tree: PageTree) -> list[Element]:
    """Subtrees of the main text, in page order."""
    shown = [x for x in tree.elements if x.dense_sum and x.tag not in INLINE and not x.skip]
    if not shown:
        return []
    if tree.root.story:  # the page names its article
        within: set[int] = set()
        for x in tree.elements:  # parents come before their children
            if x.tag in ARTICLE and not x.marked or id(x.parent) in within:
                within.add(id(x))
        shown = [x for x in shown if id(x) in within] or shown
    best = max(shown, key=lambda x: x.dense_sum)
    node, path = best, []
    while node is not None:
        path.append(node)
        node = node.parent
    best = next((x for x in path if x.tag in ARTICLE), best)
    # Where the page names its article, only the title can stand outside.
    named = [x for x in path if x.tag in ARTICLE]
    beside = {id(x) for x in (path[:path.index(named[-1]) + 1] if named else path)}
    # Every element from the best one up to the body bounds what counts as dense.
    threshold = min(x.density for x in path)
    inside, above = {id(x) for x in path[:path.index(best)]}, {id(x) for x in path}
    found: list[Element] = []
    for node in tree.elements:  # parents come before their children
        prose = 2 * (node.prose - node.link_chars) > node.chars and (id(node.parent) in beside or node.tag == "h1")
        also = node.tag not in INLINE and (node.density >= threshold or prose)
        if id(node.parent) in inside:
            inside.add(id(node))
        elif (node is best or also and id(node) not in above) and not node.skip:
            found.append(node)
            inside.add(id(node))
    return found


def blocks(node: Element) -> list[str]:
    """Texts of the blocks below an element, white space inside a block as one space."""
    found, part = [], []

    def end() -> None:
        if text := " ".join("".join(part).split()):
            found.append(text)
        part.clear()

    stack = [(node, iter(node.items))]
    while stack:
        at, items = stack[-1]
        x = next(items, None)
        if x is None:
            stack.pop()
            if at.tag not in INLINE:
                end()
        elif isinstance(x, str):
            part.append(x)
        elif not x.skip:
            if x.tag == "br":
                part.append(" ")
            elif x.tag not in INLINE:
                end()
            stack.append((x, iter(x.items)))
    end()
    return found


def extract_text(html: str | None) -> str:
    """Main text of one page, blocks joined by an empty line; empty if there is none."""
    if not html:
        return ""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    leave_out_marked(tree)
    weigh(tree)
    return "\n\n".join(b for x in main_elements(tree) for b in blocks(x))


def extract_pages(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text`` and its length in characters, ``n_chars``, to each page.

    Null and empty pages, and pages without an article, have an empty text.
    """
    def setup():
        def compute(pages: list) -> dict:
            texts = [extract_text(p) for p in pages]
            return {"text": texts, "n_chars": [len(t) for t in texts]}

        return compute

    return with_text_columns(pages, html, setup, "text string, n_chars long", keep)
