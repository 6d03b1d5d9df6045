"""Segment an HTML page into visible text blocks, each labelled with its page region."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

BLOCKS_SCHEMA = """array<struct<
    text: string, tag: string, parent: int, n_words: int, link_share: double, region: int>>"""

# Page regions inferred from the markup. FURNITURE is boilerplate such as menus and footers.
FURNITURE, BESIDE_ARTICLE, UNMARKED, MAIN, ARTICLE = range(5)

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Keywords matched against an element's class, id or role.
_BOILERPLATE_NAME = re.compile(
    r"\b(ads?|advert\w*|alert|aside|banner|breadcrumbs?|comments?|complementary|consent|"
    r"contentinfo|cookies?|copyright|dialog|discussion|foot|footer|gdpr|header|legal|login|"
    r"masthead|menu\w*|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|"
    r"recommended|related|replies|reply|respond|search|share|sharing|side|sidebar|signup|social|"
    r"sponsor\w*|subscribe|toolbar|topbar|widget)\b"
)
_ARTICLE_NAME = re.compile(r"\b(article|articlebody|entry|post|story)\b")
_MAIN_NAME = re.compile(r"\b(content|main)\b")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_TRUNCATED_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_WORD_BOUNDARY = re.compile(r"[_\d]|(?<=[a-z])(?=[A-Z])")


@dataclass(slots=True)
class _Boilerplate:
    """A boilerplate element, such as a menu or footer, with statistics about its contents."""

    outer: _Boilerplate | None
    n_chars: int = 0
    has_title: bool = False


@dataclass(slots=True)
class _Element:
    """An open element. ``box`` is the index of its nearest container, which may be itself."""

    tag: str
    box: int = 0
    region: int = UNMARKED
    furniture: _Boilerplate | None = None
    is_unseen: bool = False


class _Container(NamedTuple):
    """A block-level element: its tag, its class attribute and the index of its parent container."""

    tag: str
    style: str
    parent: int


class _Block(NamedTuple):
    text: str
    n_words: int
    link_share: float
    element: _Element


def page_blocks(html: str) -> list[tuple]:
    """Parse any string as HTML and return its blocks in document order, as ``BLOCKS_SCHEMA``."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    containers = (parser.boxes[block.element.box] for block in parser.blocks)
    return [
        (
            block.text,
            container.tag,
            container.parent,
            block.n_words,
            block.link_share,
            region,
        )
        for block, container, region in zip(
            parser.blocks, containers, _assign_regions(parser), strict=True
        )
    ]


def _assign_regions(parser: _BlockParser) -> list[int]:
    for node in reversed(parser.furniture):
        if node.outer:
            node.outer.n_chars += node.n_chars
            node.outer.has_title |= node.has_title
    regions, char_counts = [], Counter()
    for block in parser.blocks:
        # An element with the title and most of the text is a page wrapper, regardless of its name.
        node = block.element.furniture
        is_boilerplate = node and not (
            node.has_title and 2 * node.n_chars > parser.n_chars
        )
        regions.append(FURNITURE if is_boilerplate else block.element.region)
        char_counts[regions[-1]] += len(block.text)

    if 2 * char_counts[ARTICLE] > char_counts[UNMARKED] + char_counts[MAIN]:
        return [
            BESIDE_ARTICLE if region in (UNMARKED, MAIN) else region
            for region in regions
        ]
    if 2 * char_counts[MAIN] > char_counts[UNMARKED]:
        regions = [
            BESIDE_ARTICLE if region == UNMARKED else region for region in regions
        ]
    labelled = list(zip(parser.blocks, regions, strict=True))
    in_article = _infer_article_container(
        parser.boxes, [b for b, region in labelled if region >= UNMARKED]
    )
    return [
        r if in_article[block.element.box] else min(r, BESIDE_ARTICLE)
        for block, r in labelled
    ]


def _infer_article_container(
    containers: list[_Container], blocks: list[_Block]
) -> list[bool]:
    """Flag the containers likely to be part of the article on a page with no article markup.

    The article root is the title's nearest ancestor with at least a third of the non-link text or,
    if there is no title, the longest block's nearest ancestor with at least two thirds. Siblings
    of the root with the same class are treated as continuations.
    """
    prose_chars = [0.0] * len(containers)
    for block in blocks:
        prose_chars[block.element.box] += len(block.text) * (1 - block.link_share)
    titles = [
        block.element.box
        for block in blocks
        if containers[block.element.box].tag == "h1"
    ]
    seed = max(titles or range(len(containers)), key=prose_chars.__getitem__)
    for title in titles:
        prose_chars[title] = 0
    for index in range(len(containers) - 1, 0, -1):
        prose_chars[containers[index].parent] += prose_chars[index]
    article_root = containers[seed].parent
    while 3 * prose_chars[article_root] < (1 if titles else 2) * prose_chars[0]:
        article_root = containers[article_root].parent
    in_article = [article_root == 0]
    for index, container in enumerate(containers[1:], start=1):
        is_continuation = (
            bool(container.style) and container == containers[article_root]
        )
        in_article.append(
            index == article_root or is_continuation or in_article[container.parent]
        )
    return in_article


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self.boxes = [_Container("", "", 0)]
        self.furniture: list[_Boilerplate] = []
        self.n_chars = 0
        self._open = [_Element("")]
        self._n_open = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._longest: tuple[int, _Element] = (0, self._open[0])

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class fails on most of them."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            super().close()
        self.end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            if tag != "br":
                self._close("p")
                while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close(self._open[-1].tag)
        elif tag == "a":
            self._close("a")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        is_hidden = parent.is_unseen or tag in _IGNORED_TAGS
        element = _Element(tag, parent.box, parent.region, parent.furniture, is_hidden)
        if is_block:
            element.box = len(self.boxes)
            self.boxes.append(
                _Container(tag, dict(attrs).get("class") or "", parent.box)
            )
        if attrs or tag in _BOILERPLATE_TAGS or tag in ("article", "main", "h1"):
            self._read_marks(element, dict(attrs))
        self._open.append(element)
        self._n_open[tag] += 1

    def _read_marks(self, element: _Element, attrs: dict[str, str | None]) -> None:
        if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style") or ""):
            element.is_unseen = True
        if element.tag in ("html", "body"):
            return
        attr_values = (
            attrs.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        names = _WORD_BOUNDARY.sub(" ", " ".join([element.tag, *attr_values])).lower()
        is_boilerplate_tag = element.tag in _BOILERPLATE_TAGS - {"header"}
        # A header inside an article contains its title, so it is not boilerplate.
        filtered_names = (
            names.replace("header", "") if element.region == ARTICLE else names
        )
        if is_boilerplate_tag or _BOILERPLATE_NAME.search(filtered_names):
            element.furniture = _Boilerplate(element.furniture)
            self.furniture.append(element.furniture)
        if _ARTICLE_NAME.search(names):
            element.region = ARTICLE
        elif _MAIN_NAME.search(names):
            element.region = max(element.region, MAIN)
        if element.furniture and element.tag in ("h1", "main"):
            element.furniture.has_title = True

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        remaining = self._n_open.get(tag, 0) - 1
        while remaining >= 0 and self._n_open[tag] > remaining:
            self._n_open[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._texts.append(data)
            n_chars = len(data.strip())
            if self._n_open.get("a"):
                self._link_chars += n_chars
            if n_chars > self._longest[0]:
                self._longest = n_chars, element

    def end_block(self) -> None:
        if not self._texts:
            return
        if words := "".join(self._texts).split():
            text, element = " ".join(words), self._longest[1]
            link_density = min(1.0, self._link_chars / len(text))
            self.blocks.append(_Block(text, len(words), link_density, element))
            self.n_chars += len(text)
            if element.furniture:
                element.furniture.n_chars += len(text)
        self._texts, self._link_chars, self._longest = [], 0, (0, self._open[0])
