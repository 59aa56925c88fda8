"""Main text of web pages by tag-path ratios.

Each piece of text belongs to the path of block elements that leads to it. Articles put much text
and many punctuation marks on few paths, menus put single words on others. For each path the text
and the punctuation per element are measured, fused into one score, smoothed with the paths beside
it and, ever less, with those beside its ancestors, and compared with the page's best path. Paths that
come near it show where the article stands, and all that stands there belongs to it: tables, nested
lists and linked headings, too. Elements that HTML itself or their class name marks as something other
than the article (menus, forms, adverts, comments) never count.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Paths with at least this share of the best path's score are of the article.
SHARE = 0.1

#: An attribute as browsers read it: a value without quotes may hold quotes, and a stray quote is a name.
_ATTRIBUTE = r"[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]++))?+"
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?+")
#: Markup that the page ends in the middle of reaches to its end.
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<svg(?=[\s/])[^<>]*/>"
    r"|<(?P<raw>script|style|template|iframe|noscript|svg|textarea|title|select)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*(?:>|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[\s/]++|{_ATTRIBUTE})*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|(?P<text>[^<]++|<)",
    re.IGNORECASE | re.DOTALL,
)
INVISIBLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?、。，]")

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same group ends when their own end tag is missing.
SIBLINGS = {t: frozenset(g.split()) for g in ("li", "dt dd", "td th", "option", "p") for t in g.split()} | {"tr": frozenset(("td", "th", "tr"))}
OTHER = frozenset("nav footer aside form button dialog menu fieldset head object canvas".split())
_OTHER = (
    r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|"
    r"cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|related|"
    r"recommended|comments?|disqus|respond|replies|pagination|pager|widget|toolbar|complementary|contentinfo)"
)
_GROUP = r"(?:list|section|area|box|form|links?|buttons?|icons?|posts?|articles?|items?|bar|container|wrapper|\d+)"
#: Class names, ids and roles that say as a whole that an element is something other than the article.
OTHER_NAMES = re.compile(rf"(?:^|\s){_OTHER}(?:[_-]+(?:{_OTHER}|{_GROUP}))*(?=$|\s)", re.IGNORECASE)
#: Names that only mention such a thing; the element's own text decides.
DOUBTFUL_NAMES = re.compile(rf"(?:^|[\s_-]){_OTHER}(?=$|[\s_-])", re.IGNORECASE)
#: Lists that can hold an article element for each entry.
ENTRIES = re.compile(r"(?:^|\s)(?:comments?|disqus|respond|replies|related|recommended)(?=$|[\s_-])", re.IGNORECASE)
ARTICLE = ("article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold a part of a text; what is around them holds the text.
PIECES = HEADINGS | frozenset("p li ul ol dl dt dd table caption thead tbody tfoot tr td th blockquote pre figure figcaption address".split())
ROOTS = frozenset(("", "html", "body"))


@dataclass(eq=False)
class Path:
    """What a page holds on one path of elements; a path is known by its parent and its last step."""

    parent: Path | None = None
    steps: dict[tuple[str, str], Path] = field(default_factory=dict)
    elements: int = 0
    letters: int = 0
    marks: int = 0

    @property
    def own(self) -> float:
        """Text and punctuation per element, fused."""
        return fused(self.elements, self.letters, self.marks)


@dataclass(eq=False)
class Element:
    """An element of a page. other: HTML marks it as not the article; named: its name does."""

    tag: str
    path: Path
    parent: Element | None = None
    other: bool = False
    named: bool = False
    doubtful: bool = False
    entries: bool = False
    inside: bool = False  # in an article or main element, or one itself
    settled: bool = False  # an article was found in it


@dataclass
class Block:
    element: Element
    words: str
    letters: int  # outside links
    marks: int


def fused(elements: int, letters: int, marks: int) -> float:
    return letters / elements * (1 + marks / elements) if elements else 0.0


def attributes(rest: str) -> dict[str, str]:
    """The attributes of a tag; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(rest):
        found.setdefault(name.lower(), "".join(values))
    return found


class Page:
    """The elements, paths and blocks of text of a page, each in page order, so parents come first.

    A name never rules out an article or main element, nor what holds one. Only comments and related
    articles after the page's first article stay out, although each may be an article element.
    """

    def __init__(self, html: str):
        self.paths = [Path()]
        self.elements = [Element("", self.paths[0])]
        self.blocks: list[Block] = []
        self._read(html)

    def _open(self, tag: str, around: Element, found: dict[str, str], article_before: bool) -> Element:
        names = " ".join(found[name] for name in ("class", "id", "role") if found.get(name)) if found else ""
        path = around.path.steps.get((tag, names))
        if path is None:
            path = around.path.steps[tag, names] = Path(around.path)
            self.paths.append(path)
        other = around.other or tag in OTHER or tag == "header" and not around.inside
        if found and not other:
            other = "hidden" in found or found.get("aria-hidden", "").lower() == "true" or bool(INVISIBLE.search(found.get("style", "")))
        element = Element(tag, path, around, other and tag not in ("html", "body"), inside=around.inside or tag in ARTICLE)
        if tag not in ("html", "body", *ARTICLE) and names and DOUBTFUL_NAMES.search(names):
            element.named, element.doubtful = bool(OTHER_NAMES.search(names)), True
            element.entries = article_before and bool(ENTRIES.search(names))
        self.elements.append(element)
        return element

    def _read(self, html: str) -> None:
        open_, tags, text = [self.elements[0]], Counter(), []
        linked, in_link, article = 0, False, False

        def close_block() -> None:
            nonlocal linked
            words = " ".join("".join(text).split())
            if words:
                self.blocks.append(Block(open_[-1], words, max(0, len(words) - linked), len(PUNCTUATION.findall(words))))
            text.clear()
            linked = 0

        for m in TOKEN.finditer(html):
            if m["text"]:
                if not open_[-1].other:
                    text.append(unescape(m["text"]))
                    linked += len(text[-1]) * in_link
                continue
            if not m["tag"]:
                continue
            tag = m["tag"].lower()
            if tag in INLINE or tag == "br":
                if tag == "a":
                    in_link = not m["end"]
                elif tag == "br":
                    text.append(" ")
                continue
            close_block()
            in_link = False
            if m["end"]:
                while tags[tag]:
                    ended = open_.pop().tag
                    tags[ended] -= 1
                    if ended == tag:
                        break
            elif tag not in VOID:
                while open_[-1].tag in SIBLINGS.get(tag, SIBLINGS["p"]):
                    tags[open_.pop().tag] -= 1
                element = self._open(tag, open_[-1], attributes(m["rest"]) if m["rest"] else {}, article)
                if tag in ARTICLE and not element.other:
                    article, around = True, element.parent
                    while around and not around.settled:
                        around.named, around.settled = around.named and around.entries, True
                        around = around.parent
                open_.append(element)
                tags[tag] += 1
        close_block()
        ruled_out = set()
        for x in self.elements:
            if x.named or x.parent in ruled_out:
                ruled_out.add(x)
        self.blocks = [b for b in self.blocks if b.element not in ruled_out]


def containers(elements: list[Element]) -> dict[Element, Element]:
    """What would hold the article if a piece of it stood in an element: the article or main element around it,
    else the nearest element that can hold several pieces. Neither lies beyond an element with a doubtful name."""
    article: dict[Element | None, Element | None] = {None: None}
    holder: dict[Element | None, Element] = {}
    for x in elements:
        article[x] = x if x.tag in ARTICLE else None if x.doubtful else article[x.parent]
        holder[x] = holder[x.parent] if x.tag in PIECES and not x.doubtful else x
    return {x: article[x] or holder[x] for x in elements}


def main_text(html: str | None) -> str:
    """The article's blocks joined by one space; empty for NULL and for pages without text.

    The time grows with the length of the page, however deep its elements are nested.
    """
    page = Page(html or "")
    for b in page.blocks:
        path = b.element.path
        path.elements += 1
        path.letters += b.letters
        path.marks += b.marks
    beside = {path: [0, 0, 0] for path in page.paths}
    for path in page.paths[1:]:
        for k, n in enumerate((path.elements, path.letters, path.marks)):
            beside[path.parent][k] += n
    smooth = {page.paths[0]: 0.0}  # of the paths beside those that lead on from a path; half as much for each step up
    for path in page.paths[1:]:
        smooth[path] = max(fused(*beside[path]), smooth[path.parent] / 2)
    own = {b.element.path: b.element.path.own for b in page.blocks}
    score = {path: max(own[path], smooth[path.parent] if path.letters and path.parent else 0.0) for path in own}
    least = SHARE * max(score.values(), default=0)
    holder = containers(page.elements)
    articles = {holder[b.element] for b in page.blocks if own[b.element.path] >= least > 0}

    # Whether blocks in an element belong to the article: True, or the score that has to speak for them. A body can
    # hold all the rest of the page, too: there, only loose pieces right in it belong, but no menus.
    belongs: dict[tuple[Element | None, bool], bool | dict] = {(None, True): score, (None, False): score}
    for x in page.elements:
        for loose in (True, False):
            if x in articles and (loose or x.tag not in ROOTS):
                belongs[x, loose] = True
            else:
                belongs[x, loose] = own if x.doubtful else belongs[x.parent, loose and x.tag in PIECES]
    kept = []
    for b in page.blocks:
        speaks = belongs[b.element, b.letters > 0 or b.element.tag in HEADINGS]
        if speaks is True or speaks[b.element.path] >= least:
            kept.append(b.words)
    return " ".join(kept)


def extracted_text(html: str = "html") -> Column:
    """Main text of each page."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(F.col(html))
