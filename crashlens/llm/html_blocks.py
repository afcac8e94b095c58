"""Parse HTML into a sequence of text blocks annotated with their position in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p li dt dd pre caption figcaption summary legend th".split()
)
_TEXT_GROUP_TAGS = frozenset(
    "ul ol dl blockquote figure hgroup table thead tbody tfoot tr".split()
)
_SECTION_TAGS = frozenset(
    "html body main article section div td center details address fieldset "
    "header footer nav aside form dialog menu".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _TEXT_GROUP_TAGS | _SECTION_TAGS | {"hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video "
    "button select textarea".split()
)

# Maps each start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and attribute keywords (class, id, etc.) that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs "
    "byline comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "discussion foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter "
    "notice overlay pager pagination popular popup promo rail recommended related replies reply "
    "responses search share sharing side sidebar signup social sponsor sponsored subscribe tags "
    "toolbar topbar trending widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_QUALIFIERS = re.compile(r"\b(has|with|no|tag|category)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,}")
_COLLAPSIBLE_WHITESPACE = re.compile(r" [ \t-\r]+|[\t-\r][ \t-\r]*")


class ContentHint(IntEnum):
    """How strongly the enclosing markup indicates that a block is main content."""

    NONE = 0
    CLASS_NAME = 1
    MAIN = 2
    ARTICLE = 3


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with state inherited from ancestors and aggregated from descendants."""

    tag: str
    depth: int = 0
    block_tag: str = ""
    section: Element | None = None
    unread: bool = False
    in_link: bool = False
    claim: ContentHint = ContentHint.NONE
    furniture: Element | None = None
    chars: int = 0
    n_blocks: int = 0
    holds_main_part: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text between block-level tags.

    ``section`` identifies the nearest sectioning element that also contains other blocks.
    ``steps`` is the tree distance from the previous block.
    """

    text: str
    link_share: float
    tag: str
    section: int
    steps: int
    claim: ContentHint
    in_furniture: bool


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections and oversized numeric character references.
    # Browsers treat these as a comment and the replacement character, respectively.
    parser.feed(_OVERSIZED_CHAR_REF.sub("&#0", html.replace("<![", "<!-[")))
    parser.close()
    return parser.blocks()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("")]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[tuple[str, Element]] = []
        self.shallowest = self.last_depth = 0
        self.found: list[tuple[str, float, int, Element]] = []

    def blocks(self) -> list[Block]:
        self._end_block()
        while len(self.open) > 1:
            self._pop()
        return [
            Block(
                text,
                link_density,
                e.block_tag,
                _find_section_id(e),
                distance,
                e.claim,
                self._is_furniture(e),
            )
            for text, link_density, distance, e in self.found
        ]

    def _is_furniture(self, element: Element) -> bool:
        """Return whether the element is in a boilerplate container.

        A non-header container with the headline or main element and most of the page's text is
        treated as a layout wrapper instead, regardless of its name.
        """
        container = element.furniture
        if container is None:
            return False
        is_wrapper = (
            container.holds_main_part and 2 * container.chars > self.open[0].chars
        )
        return container.tag == "header" or not is_wrapper

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self.open[-1].unread:
            self._end_block()
            while (
                open_tag := self.open[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self.open.append(_create_child_element(self.open[-1], tag, dict(attrs)))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.unread:
            self.pieces.append((data, element))

    def _pop(self) -> Element:
        if self.open[-1].depth > self.open[-2].depth:
            self._end_block()
        element = self.open.pop()
        parent = self.open[-1]
        parent.chars += element.chars
        parent.n_blocks += element.n_blocks
        parent.holds_main_part |= element.holds_main_part
        self.open_tags[element.tag] -= 1
        self.shallowest = min(self.shallowest, parent.depth)
        return element

    def _end_block(self) -> None:
        fragments, self.pieces = self.pieces, []
        if text := _COLLAPSIBLE_WHITESPACE.sub(
            " ", "".join(data for data, _ in fragments)
        ).strip():
            _, element = max(fragments, key=lambda fragment: len(fragment[0].strip()))
            link_chars = sum(
                len(data.strip()) for data, parent in fragments if parent.in_link
            )
            distance = self.last_depth + element.depth - 2 * self.shallowest
            self.found.append(
                (text, min(link_chars / len(text), 1.0), distance, element)
            )
            self.open[-1].chars += len(text)
            self.open[-1].n_blocks += 1
            self.shallowest = self.last_depth = element.depth


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    # Class names inside <pre> are for syntax highlighting, so "comment" is not a user comment.
    words = set() if parent.block_tag == "pre" else _extract_name_words(tag, attributes)
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    is_skipped = parent.unread or tag in _SKIPPED_TAGS or bool(is_hidden)
    is_block = tag in _BLOCK_TAGS and not is_skipped
    hint = _get_content_hint(tag, attributes, words)
    element = Element(
        tag,
        depth=parent.depth + is_block,
        block_tag=tag if is_block else parent.block_tag,
        section=parent if parent.tag in _SECTION_TAGS else parent.section,
        unread=is_skipped,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        claim=max(parent.claim, hint),
        furniture=parent.furniture,
        holds_main_part=hint == ContentHint.MAIN or tag == "h1",
    )
    in_content = parent.claim or (words & _CONTENT_WORDS) - {"main"}
    is_page_header = (tag == "header" or "header" in words) and not in_content
    # The HTML standard uses nested <article> elements for user comments.
    is_user_comment = tag == "article" and parent.claim == ContentHint.ARTICLE
    if (
        is_page_header
        or is_user_comment
        or tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
    ):
        element.furniture = element
    return element


def _extract_name_words(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the lowercase words in an element's class, id, role and itemprop attributes.

    ``html`` and ``body`` are skipped because their attributes only describe what the page
    contains. Headings use only class and role, since their id just repeats the heading text.
    """
    if not attributes or tag in ("html", "body"):
        return set()
    keys = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    names = " ".join(attributes.get(key) or "" for key in keys)
    return {word.lower() for word in _NAME_WORDS.findall(_QUALIFIERS.sub("", names))}


def _get_content_hint(
    tag: str, attributes: dict[str, str | None], words: set[str]
) -> ContentHint:
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ContentHint.ARTICLE
    if tag == "main" or attributes.get("role") == "main":
        return ContentHint.MAIN
    return ContentHint.CLASS_NAME if words & _CONTENT_WORDS else ContentHint.NONE


def _find_section_id(element: Element) -> int:
    section = element if element.tag in _SECTION_TAGS else element.section
    while section and section.n_blocks < 2:
        section = section.section
    return id(section)
