"""Parse an HTML page into text blocks and hashes of the element subtrees that contain them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, count

from xxhash import xxh64_intdigest

# Zones inferred from markup, from least (FURNITURE, i.e. boilerplate) to most likely main content.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# HTML tags grouped by role: void, non-content, prose, boilerplate and block-level.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_PROSE_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "address article body br caption center dd details div dl dt fieldset figcaption figure hgroup "
        "hr html li main ol section summary table tbody td tfoot th thead tr ul".split()
    )
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in role, class and id attributes that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar".split()
)
# Classes that describe a state or a topic, such as `has-sidebar` or `tag-cookies`.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![^\s_-])(?:has|no|with|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")
_MAIN_CONTENT_FRACTION = 2 / 3


@dataclass(slots=True)
class _Element:
    tag: str
    zone: int
    shown: bool
    in_link: bool
    block_depth: int
    first_block: int = 0
    number: int = -1
    content: list[str] = field(default_factory=list)


def parse_outline(html: str) -> Outline:
    """Parse a page, reparsing it if the article's wrappers were misclassified as boilerplate."""
    outline = Outline(html)
    if wrappers := outline.wrappers():
        outline = Outline(html, wrappers)
    outline.mark_story()
    return outline


class Outline(HTMLParser):
    """Lenient HTML parser; unclosed elements end with their parent or at the end of the page.

    `blocks` holds (text, zone) in page order. `subtrees` holds (hash, first, end, is_prose) for
    each block-level element with text, whose blocks are `blocks[first:end]`. The hash covers tags
    and text but excludes attributes, which often vary between pages. Elements whose numbers are in
    `wrappers` are never classified as boilerplate.
    """

    def __init__(self, html: str, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__()
        self._wrappers, self._numbers = wrappers, count()
        self._around_headline: list[tuple[_Element, int]] = []
        self._last_headline = -1
        self.blocks: list[tuple[str, int]] = []
        self.subtrees: list[tuple[int, int, int, bool]] = []
        self._stack = [_Element("", UNMARKED, True, False, 0)]
        self._n_open: Counter[tuple[str, int]] = Counter()
        self._text: list[str] = []
        self._only_links = True
        # Unlike browsers, HTMLParser may raise on marked sections and huge character references.
        self.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html).replace("<![", "<!?["))
        self.close()
        self._close_down_to(1)
        self._end_block()

    def wrappers(self) -> frozenset[int]:
        """Return the numbers of boilerplate elements that wrap a headline and most of the text.

        A typical example is `<div id=nav-layout>`.
        """
        containers = self._story_holders(FURNITURE)
        return frozenset(
            element.number for element, _ in containers if element.zone == FURNITURE
        )

    def mark_story(self) -> None:
        """Treat the smallest element containing a headline and most of the text as `<main>`."""
        for element, end in self._story_holders(UNMARKED)[:1]:
            span = slice(element.first_block, end)
            self.blocks[span] = [
                (t, MAIN if z == UNMARKED else z) for t, z in self.blocks[span]
            ]

    def updatepos(self, i: int, j: int) -> int:
        """Skip the base parser's line number tracking, which is unused here."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS and self._stack[-1].shown
        if is_block:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while is_block and (
            self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_down_to(self._block.block_depth)
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        zone = _classify_zone(tag, attributes, parent.zone)
        number = next(self._numbers)
        if zone == FURNITURE and number in self._wrappers:
            zone = ARTICLE if tag == "article" else parent.zone
        is_inline_boilerplate = not is_block and zone == FURNITURE != parent.zone
        element = _Element(
            tag,
            zone,
            parent.shown and tag not in _NON_CONTENT_TAGS and not is_inline_boilerplate,
            parent.in_link or tag == "a" and "href" in attributes,
            len(self._stack) if is_block else parent.block_depth,
            len(self.blocks),
            number,
        )
        self._stack.append(element)
        self._n_open[_get_end_tag_scope(tag, element)] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[_get_end_tag_scope(tag, self._stack[-1])]:
            depth = len(self._stack) - 1
            while self._stack[depth].tag != tag:
                depth -= 1
            self._close_down_to(depth)
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._stack[-1].shown:
            self._text.append(data)
            if self._only_links and not self._stack[-1].in_link:
                self._only_links = not any(map(str.isalnum, data))

    @property
    def _block(self) -> _Element:
        return self._stack[self._stack[-1].block_depth]

    def _story_holders(self, min_zone: int) -> list[tuple[_Element, int]]:
        """Return (element, end block index) for candidate main content containers, innermost first.

        The result is empty if the markup already declares a main content area.
        """
        if any(zone > UNMARKED for _, zone in self.blocks):
            return []
        offsets = list(
            accumulate((len(t) * (z >= min_zone) for t, z in self.blocks), initial=0)
        )
        return [
            (element, end)
            for element, end in self._around_headline
            if end > element.first_block + 1
            and offsets[end] - offsets[element.first_block]
            > _MAIN_CONTENT_FRACTION * offsets[-1]
        ]

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            block = self._block
            is_menu = (
                self._only_links
                and block.zone < ARTICLE
                and block.tag not in _PROSE_TAGS
            )
            self.blocks.append((text, FURNITURE if is_menu else block.zone))
            block.content.append(text)
        self._text, self._only_links = [], True

    def _close_down_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1] is self._block:
                self._end_block()
            element = self._stack.pop()
            self._n_open[_get_end_tag_scope(element.tag, element)] -= 1
            if element.content:
                content = "\n".join([element.tag, *element.content]).encode()
                digest = xxh64_intdigest(content, element.zone) >> 1
                is_prose = element.zone == ARTICLE or element.tag in _PROSE_TAGS
                self.subtrees.append(
                    (digest, element.first_block, len(self.blocks), is_prose)
                )
                self._block.content.append(f"\t{digest}")
                if element.tag == "h1":
                    self._last_headline = element.first_block
                elif self._last_headline >= element.first_block:
                    self._around_headline.append((element, len(self.blocks)))


def _get_end_tag_scope(tag: str, element: _Element) -> tuple[str, int]:
    """Return an end tag's scope: the enclosing block for inline tags, else the whole page."""
    return tag, (
        -1 if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS else element.block_depth
    )


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    if tag in _BOILERPLATE_TAGS and (tag, parent_zone) != ("header", ARTICLE):
        return FURNITURE
    if attributes and _has_boilerplate_name(attributes, parent_zone):
        return FURNITURE
    return ARTICLE if tag == "article" else parent_zone


def _has_boilerplate_name(attributes: dict[str, str], parent_zone: int) -> bool:
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    names = " ".join(
        attributes[key] for key in ("role", "class", "id") if key in attributes
    )
    words = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    }
    is_site_header = (
        "header" in words
        and parent_zone < MAIN
        and not words & {"article", "entry", "post"}
    )
    return is_site_header or not words.isdisjoint(_BOILERPLATE_NAMES)
