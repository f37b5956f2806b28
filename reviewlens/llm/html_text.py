"""Main text of web pages by tree scoring.

Every paragraph gives points for its length and commas to the elements that
hold it, fully to the nearest and by half to the next.  An element's points
are discounted by the share of its text inside links.  The best element is
taken as the article; of what stands around it, only lists of links go.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never article text.
SKIPPED = frozenset("""script style noscript template head title nav header footer aside button select
    textarea input iframe object embed svg canvas audio video dialog menu""".split())
#: What a head may hold; anything else starts the body, as both tags between them can be left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: What an opening tag closes if it is still open: HTML lets these end tags be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Elements that such an implied end does not reach across.
WALLS = frozenset("html body div article section main table ul ol dl blockquote".split())
#: Class names, ids and roles of page furniture.  Page wrappers have such names too, as in "has-sidebar".
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner\w*|sponsor\w*|promo\w*|popup|modal|cookies?|consent|gdpr|notices?"
    r"|comments?|disqus|respond|repl(?:y|ies)|sidebar\w*|side-?bar|widget\w*|nav\w*|menu\w*|breadcrumbs?|footer\w*"
    r"|site-?header|masthead|share|sharing|social|related|newsletter|subscribe|signup|login|pagination|pager"
    r"|contentinfo|complementary|search|skip|forms?)(?:$|[\s_-])", re.I)
#: Names of reader comments, which may be longer than the article.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?(?:[_-]?(?:area|list|section|thread|body|wrap(?:per)?|content|\d+))?"
                      r"|disqus\w*|respond|replies)(?:$|\s)", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Text around the article with a larger share in links is a list of links.
LINKED_SHARE = 0.5
#: White space, as HTML and readers see it.
SPACE = re.compile(r"\s+")
END_TAG = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)")
#: A tag, comment or declaration that the page ends in.
UNFINISHED = re.compile(r"<[a-zA-Z/!?].*", re.S)


class _Element:
    __slots__ = ("tag", "parent", "name", "items", "points", "chars", "linked")

    def __init__(self, tag: str, parent: _Element | None, name: str = ""):
        self.tag, self.parent, self.name, self.items = tag, parent, name, []
        self.points, self.chars, self.linked = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


class _Tree(HTMLParser):
    """Builds the elements that may hold article text; all others are left out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("html", None)
        #: Open elements by tag, and end tags that are still to come.
        self.open, self.ahead = Counter(), Counter(tag.lower() for tag in END_TAG.findall(html))
        #: The skipped element's tag, once for each of that name open in it, and what else is open in it.
        self.skipping: list[str] = []
        self.inside: Counter[str] = Counter()
        #: What to go on skipping after a heading.
        self.resumed: list[str] = []
        end = html.rfind(">") + 1
        self.feed(html[:end])
        if self.cdata_elem is None:
            self.handle_data(unescape(UNFINISHED.sub("", self.rawdata + html[end:])))

    def _unclosed(self) -> bool:
        """Whether the skipped element lacks an end tag, so that it must not run to the end of the page."""
        return len(self.skipping) > self.ahead[self.skipping[0]]

    def handle_starttag(self, tag, attrs):
        if self.skipping:
            if (self.skipping[0] == "head" and tag not in IN_HEAD) or (tag in ("article", "main") and self._unclosed()):
                self.skipping = []
            elif tag in HEADINGS and self.skipping[0] == "header" and self.open["article"]:
                self.resumed, self.skipping = self.skipping, []  # the article's own title
            else:
                if tag == self.skipping[0]:
                    self.skipping.append(tag)
                elif tag not in VOID:
                    self.inside[tag] += 1
                return
        if tag in VOID:
            if tag in ("br", "hr"):
                self.at.items.append("\n" if tag == "hr" else " ")
            return
        if tag in SKIPPED:
            self.skipping, self.inside = [tag], Counter()
            return
        if tag in ENDS:
            self._close(ENDS[tag])
        elif tag in BLOCKS:
            self._close({"p"})
        names = ["form"] * (tag == "form") + [value for key, value in attrs if key in ("class", "id", "role") and value]
        child = _Element(tag, self.at, " ".join(names))
        self.at.items.append(child)
        self.at = child
        self.open[tag] += 1

    def _leave(self, element):
        """Close ``element`` and all that is open in it."""
        while self.at is not element.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close(self, tags):
        """Close the nearest open element of ``tags`` within the current container."""
        element = self.at
        if not any(self.open[tag] for tag in tags):
            return
        while element.parent is not None and element.tag not in tags:
            if element.tag in WALLS:
                return
            element = element.parent
        if element.parent is not None:
            self._leave(element)

    def handle_endtag(self, tag):
        self.ahead[tag] -= 1
        if self.skipping:
            if tag == self.skipping[0]:
                self.skipping.pop()
                return
            if self.inside[tag] or not self.open[tag] or self.ahead[self.skipping[0]] >= len(self.skipping):
                self.inside[tag] -= self.inside[tag] > 0
                return
            self.skipping = []  # an element around the skipped one ends, which has no end tag itself
        if self.open[tag]:
            element = self.at
            while element.parent is not None and element.tag != tag:
                if element.tag in WALLS and tag not in WALLS:
                    break
                element = element.parent
            if element.parent is not None and element.tag == tag:
                self._leave(element)
        if self.resumed and (tag in HEADINGS or tag == "header"):
            self.skipping, self.resumed = [] if tag == "header" else self.resumed, []

    def handle_data(self, data):
        if not self.skipping:
            self.at.items.append(data)


def _walk(top: _Element) -> Iterator[tuple[_Element | str, bool]]:
    """Elements (entered: True, left: False) and texts in page order, without recursion."""
    stack: list[tuple[_Element, int]] = [(top, 0)]
    yield top, True
    while stack:
        element, i = stack.pop()
        if i == len(element.items):
            yield element, False
            continue
        stack.append((element, i + 1))
        item = element.items[i]
        yield item, True
        if isinstance(item, _Element):
            stack.append((item, 0))


def _blocks(top: _Element) -> list[str]:
    """The texts of blocks within ``top``, white space made single, empty ones left out."""
    blocks, now = [], []
    for item, _ in _walk(top):
        if isinstance(item, str) and item != "\n":
            now.append(item)
        elif isinstance(item, str) or item.tag in BLOCKS:
            blocks.append("".join(now))
            now = []
    blocks.append("".join(now))
    return [text for block in blocks if (text := SPACE.sub(" ", block).strip())]


def _measure(root: _Element) -> None:
    """Text sizes and points of all elements, paragraphs scoring for what holds them."""
    links = 0
    for item, entered in _walk(root):
        if isinstance(item, str):
            continue
        if entered:
            item.points, item.chars, item.linked = 0.0, 0, 0
            links += item.tag == "a"
            continue
        links -= item.tag == "a"
        own = [part for part in item.items if isinstance(part, str)]
        size = sum(len(part.strip()) for part in own)
        item.chars += size
        item.linked += size if links or item.tag == "a" else 0
        if item.parent is None:
            break
        item.parent.chars += item.chars
        item.parent.linked += item.linked
        if item.tag in BLOCKS and item.chars:
            commas = sum(part.count(",") + part.count("，") + part.count("、") for part in own)
            points = (size > 0) + commas + min(size / 100, 3)
            item.parent.points += points
            if item.parent.parent is not None:
                item.parent.parent.points += points / 2


def _drop_furniture(root: _Element) -> None:
    """Take out the elements named like furniture that do not hold the page's content.

    Such an element stays if it holds an article or main element with text
    outside links, or more of such text than all that stays without it; beside
    an article it takes three times as much, as a sidebar may outgrow a short
    one, and so it does for a form, which may be a page's wrapper too.  The largest are decided first, and equal names together, as a page
    may repeat its wrapper.  Reader comments do not stay for their size.
    """
    holders, above = {root}, set()
    for item, entered in _walk(root):
        if (entered and not isinstance(item, str) and item.tag in ("article", "main") and item.chars > item.linked
                and not COMMENTS.search(item.name)):
            while item not in holders:
                holders.add(item)
                item = item.parent
                above.add(item)
    plain, sizes, waiting = 0, {}, {}
    opened = [(root, root in above)]  # with whether an article stands beside what is inside
    while opened:
        while opened:
            element, beside = opened.pop()
            plain += element.chars - element.linked
            for item in element.items:
                if isinstance(item, str):
                    continue
                # What is inside is counted when the element itself is opened.
                size = item.chars - item.linked
                plain -= size
                if item in holders or item.tag in ("html", "body", "article", "main") or not FURNITURE.search(item.name):
                    opened.append((item, item in above if item.tag in ("article", "main") else beside))
                    continue
                waiting.setdefault(item.name, []).append((item, beside))
                if not COMMENTS.search(item.name):
                    few = beside or item.tag == "form"
                    sizes[item.name] = sizes.get(item.name, 0) + (size / 3 if few else size)
        largest = max(sizes, key=sizes.get, default=None)
        if largest is not None and sizes.pop(largest) > plain:
            opened = waiting.pop(largest)
    dropped = {element for elements in waiting.values() for element, _ in elements}
    for parent in {element.parent for element in dropped}:
        parent.items = [("\n" if item.tag in BLOCKS else "") if item in dropped else item for item in parent.items]


def _drop_link_lists(best: _Element) -> None:
    """Take lists of links out of what stands around ``best``, at every level of the page.

    Each block is judged alone, text and inline elements between blocks
    together.  Headings stay, as titles often link to their own page.
    """
    while best.parent is not None:
        kept, run = [], []
        for item in [*best.parent.items, None]:
            block = item is None or isinstance(item, _Element) and (item is best or item.tag in BLOCKS)
            if not block:
                run.append(item)
                continue
            chars = sum(len(x.strip()) if isinstance(x, str) else x.chars for x in run)
            linked = sum(x.linked for x in run if isinstance(x, _Element))
            kept += run if linked <= LINKED_SHARE * chars else ["\n"]
            run = []
            if item is not None:
                stays = item is best or item.tag in HEADINGS or item.linked <= LINKED_SHARE * item.chars
                kept.append(item if stays else "\n")
        best.parent.items = kept
        best = best.parent


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by line feeds; empty if there is none.

    Character references are decoded.  Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and reader comments are left out
    by their tags, class names, ids and roles before anything is scored, but
    no element that holds the content is left out for its name.  Of an
    article's own header the headings stay.  End tags may be missing.
    """
    tree = _Tree((html or "").replace("\0", ""))
    _measure(tree.root)
    _drop_furniture(tree.root)
    _measure(tree.root)
    best = tree.root
    for item, entered in _walk(tree.root):
        if entered and not isinstance(item, str) and (item.score(), item.tag in ("article", "main")) > (
                best.score(), best.tag in ("article", "main")):
            best = item
    # A container inside the article, such as a quote, must not hide the rest of it.
    holder = best
    while holder is not None and holder.tag not in ("article", "main"):
        holder = holder.parent
    _drop_link_lists(holder or best)
    return "\n".join(_blocks(tree.root))


def article_text(html: Column) -> Column:
    """Main text of a column of pages; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def of_pages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return of_pages(html)
