"""Parse an HTML page into layout elements and their visible text blocks."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

MAX_LINK_DENSITY = 0.7

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "button iframe noscript script select style svg template textarea title".split()
)
_SECTION_TAGS = set(
    "article aside center dialog div footer form header main menu nav section".split()
)
_LIST_AND_TABLE_TAGS = set("dl ol table td tr ul".split())
_PARAGRAPH_TAGS = set(
    "address blockquote br caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr "
    "legend li p pre summary th".split()
)
_BLOCK_TAGS = _SECTION_TAGS | _LIST_AND_TABLE_TAGS | _PARAGRAPH_TAGS
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu nav navbar "
    "navigation newsletter notice popup promo related replies share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
# A name such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none")
_TAG_START = re.compile(r"</?[A-Za-z]")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass
class Element:
    """A layout element. ``names`` holds the words in its id, class and role attributes.

    ``style`` lists its own tag and descendant tags, down to the next layout elements.
    ``is_furniture`` is true if its tag or names indicate boilerplate.
    """

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    is_article: bool = False
    in_article: bool = False
    is_furniture: bool = False
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


class Block(NamedTuple):
    """A paragraph, heading, cell or line of text, with the index of its containing element."""

    element: int
    text: str


class _OpenTag(NamedTuple):
    tag: str
    element: int
    innermost_block: str
    is_hidden: bool


def parse_outline(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements in pre-order (root at 0) and its blocks in document order."""
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _OutlineParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def subtree_totals(elements: list[Element], values: Iterable[float]) -> list[float]:
    """Sum ``values`` over each element and all its descendants."""
    totals = list(values)
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def find_boilerplate_elements(elements: list[Element]) -> set[int]:
    """Return indices of elements that are marked as boilerplate, link-heavy or outside the article.

    Boilerplate markers are ignored on a subtree that contains the headline and most of the text,
    since it is a wrapper, such as a form around the whole page.
    """
    char_counts = subtree_totals(elements, (element.chars for element in elements))
    headline_counts = subtree_totals(
        elements, ("h1" in element.style for element in elements)
    )
    boilerplate = set()
    for index, element in enumerate(elements):
        is_wrapper = (
            headline_counts[index]
            and 2 * char_counts[index] > char_counts[0]
            and element.tag != "header"
        )
        if element.parent in boilerplate or (element.is_furniture and not is_wrapper):
            boilerplate.add(index)
    has_article = any(
        element.is_article and index not in boilerplate
        for index, element in enumerate(elements)
    )
    for index, element in enumerate(elements):
        is_link_heavy = element.link_chars > MAX_LINK_DENSITY * element.chars
        if not element.in_article and (has_article or is_link_heavy):
            boilerplate.add(index)
    return boilerplate


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element(-1, "")]
        self.blocks: list[Block] = []
        self._stack = [_OpenTag("", 0, "", False)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and not self._stack[-1].is_hidden:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        while is_block and self._stack[-1].innermost_block in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(self._stack[-1].innermost_block)
        _, element_index, block_tag, is_hidden = self._stack[-1]
        attributes = {name: (value or "").lower() for name, value in attrs}
        is_hidden |= tag in _INVISIBLE_TAGS or "hidden" in attributes
        is_hidden |= "style" in attributes and bool(
            _HIDDEN_STYLE.search(attributes["style"])
        )
        if not is_hidden:
            self.elements[element_index].style.append(tag)
            if is_block:
                element_index = self._enter(element_index, tag, attributes)
        block_tag = tag if is_block or tag in _INVISIBLE_TAGS else block_tag
        self._stack.append(_OpenTag(tag, element_index, block_tag, is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed = self._stack[-1]
            if closed.tag in _BLOCK_TAGS and not closed.is_hidden:
                self.end_block()
            self._stack.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._text.append(data)
            if self._open_tags["a"]:
                self.elements[self._stack[-1].element].link_chars += len(data.strip())

    def end_block(self) -> None:
        # Split as bytes to preserve non-breaking and other non-ASCII spaces, as browsers do.
        if self._text and (words := "".join(self._text).encode().split()):
            block = Block(self._stack[-1].element, b" ".join(words).decode())
            self.blocks.append(block)
            self.elements[block.element].chars += len(block.text)
        self._text.clear()

    def _enter(self, parent_index: int, tag: str, attributes: dict[str, str]) -> int:
        """Add an element for the tag and return its index. Plain prose markup reuses the parent."""
        parent = self.elements[parent_index]
        names = " ".join(
            attributes[name] for name in ("id", "class", "role") if name in attributes
        )
        is_layout = tag in _SECTION_TAGS or (
            tag in _LIST_AND_TABLE_TAGS and not parent.in_article
        )
        if not is_layout and not names:
            return parent_index
        words = tuple(_NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names)))
        boilerplate_markers = (
            _BOILERPLATE_TAGS & {tag}
        ) | _BOILERPLATE_WORDS.intersection(words)
        if parent.in_article:
            boilerplate_markers.discard("header")
        is_article = tag in ("article", "main") or attributes.get("role") == "main"
        in_article = is_article or parent.in_article
        self.elements.append(
            Element(
                parent_index,
                tag,
                words,
                is_article,
                in_article,
                bool(boilerplate_markers),
                style=[tag],
            )
        )
        return len(self.elements) - 1
