"""Parse a web page into DOM leaf blocks: the text segments between block boundaries."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML element categories: void, inline, and not rendered as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Optional end tags: maps a start tag to the elements it closes when it appears directly inside one.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `names` holds its class, id, role and itemprop attribute values."""

    tag: str
    names: str = ""
    parent: Element | None = field(default=None, repr=False)
    shown: bool = True


@dataclass(slots=True)
class Block:
    """Text contained directly in `element`, with whitespace collapsed.

    `inline_names` holds the naming attributes of an inline element at the start of the block.
    """

    text: str
    element: Element
    link_chars: int
    inline_names: str
    opens_with_link: bool


@dataclass(slots=True)
class Page:
    """A parsed page. Elements and blocks are in document order, so parents precede children."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones.

    Scripts, styles and hidden elements produce no blocks. A single `<br>` becomes a space, and two
    in a row end the block.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.page


def _join_naming_attributes(attributes: dict[str, str | None]) -> str:
    return " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._current = Element("")
        self.page = Page("", [self._current], [])
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._inline_names = ""
        self._opens_with_link = False
        self._link_holder: Element | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        hidden = tag in _NON_RENDERED_TAGS or bool(attrs) and _is_hidden(attributes)
        if tag in _VOID_TAGS:
            self._void(tag)
        elif hidden or (tag in _INLINE_TAGS and not self._current.shown):
            self._push(tag, "", shown=False)
        elif tag in _INLINE_TAGS:
            if tag == "a" and "href" in attributes:
                self._link_holder = self._current
            if attrs and not self._parts:
                self._inline_names = self._inline_names or _join_naming_attributes(
                    attributes
                )
        else:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while self._current.tag in tags_to_close or self._current.tag in (
                "p",
                "head",
            ):
                self._pop()
            self._push(tag, _join_naming_attributes(attributes), self._current.shown)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag] and tag not in ("body", "html"):
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._link_holder = None
        elif tag == "p" and self._current.shown:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._current.shown:
            if self._current.tag == "title" and not self.page.title:
                self.page.title = " ".join(data.split())
        elif not data.isspace():
            if not self._parts:
                self._opens_with_link = self._link_holder is not None
            self._parts.append(data)
            self._after_break = False
            self._link_chars += len(data.strip()) if self._link_holder else 0
        elif self._parts:
            self._parts.append(" ")

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...]>` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            leading_markup = self._inline_names, self._opens_with_link
            self.page.blocks.append(
                Block(text, self._current, self._link_chars, *leading_markup)
            )
        self._parts, self._link_chars, self._inline_names = [], 0, ""

    def _void(self, tag: str) -> None:
        if not self._current.shown:
            return
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True

    def _push(self, tag: str, names: str, shown: bool) -> None:
        if shown:
            self.end_block()
        self._current = Element(tag, names, self._current, shown)
        self._open[tag] += 1
        if shown:
            self.page.elements.append(self._current)

    def _pop(self) -> str:
        element = self._current
        if element.shown:
            self.end_block()
        if self._link_holder is element:
            self._link_holder = None
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag
