"""Split an HTML page into text blocks, each annotated with its markup context.

Malformed HTML is tolerated: an end tag closes all nested elements, and unmatched end tags are
ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in a page.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Words in a class, id or role that indicate boilerplate, and full names that indicate content.
_BOILERPLATE_WORDS = frozenset(
    """alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo recommended related replies reply share
    sidebar signup social sponsor subscribe toolbar widget""".split()
)
_CONTENT_NAME = re.compile(
    r"(article|entry|main|post|story)[-_]*(body|content|text)?|content"
)
# Names such as has-sidebar or tag-social are modifiers and do not identify the element's role.
_MODIFIER_NAME = re.compile(r"(?<!\S)(category|has|no|tag|with|without)[-_]\S*")
# Words that indicate an ad, which can also appear inline within a paragraph.
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts sponsored".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_HEADING = re.compile(r"h[1-6]")


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """A parsed HTML element. ``blocks`` holds the indices of the blocks it contains.

    ``box``, ``furniture`` and ``content`` are the nearest enclosing block-level, boilerplate and
    content elements, respectively. Each may be the element itself.
    """

    tag: str
    parent: Element | None = None
    box: Element | None = None
    furniture: Element | None = None
    content: Element | None = None
    blocks: range = range(0)
    in_title_area: bool = False
    in_link: bool = False
    is_unread: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text between block-level tags, with its enclosing block-level element."""

    text: str
    link_density: float
    box: Element

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return bool(_HEADING.fullmatch(self.box.tag))


def split_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the page's blocks in document order and the elements marked up as content."""
    parser = _BlockParser()
    # The standard parser raises on unknown marked sections, which are comments in HTML, and on
    # character references with thousands of digits.
    html = _LONG_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<!-["))
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.blocks, parser.contents


def _should_skip_element(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether an element has no body text (code, controls, hidden content, inline ads)."""
    if tag in _SKIPPED_TAGS or "hidden" in attributes:
        return True
    if tag not in _BLOCK_TAGS and _match_name_words(
        attributes.get("class"), _ADVERT_WORDS
    ):
        return True
    return bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))


def _match_name_words(names: str | None, keywords: frozenset[str]) -> set[str]:
    """Return the keywords found in an element's class, id or role names."""
    words = _NAME_WORD.findall(_MODIFIER_NAME.sub("", names)) if names else ()
    return {word.lower() for word in words} & keywords


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.contents: list[Element] = []
        self._open = Element("")
        self._open.box = self._open
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ends_block = tag in _BLOCK_TAGS or (tag == "br" and self._after_break)
        if ends_block and not self._open.is_unread:
            self._end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open.box.tag, ()):
            self._close(self._open.box.tag)
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open.is_unread:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._open.in_link:
                self._link_chars += sum(map(len, data.split()))

    def close(self) -> None:
        # Any remaining input that starts like a tag is truncated markup.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._close("")

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open
        self._open_tags[tag] += 1
        self._open = Element(
            tag=tag,
            parent=parent,
            box=parent.box,
            furniture=parent.furniture,
            content=parent.content,
            blocks=range(len(self.blocks), len(self.blocks)),
            in_title_area=parent.in_title_area,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            is_unread=parent.is_unread or _should_skip_element(tag, attributes),
        )
        if tag in _BLOCK_TAGS:
            self._open.box = self._open
            # A heading's id repeats its text, so it says nothing about the heading's role.
            name_attrs = (
                ("class", "role")
                if _HEADING.fullmatch(tag)
                else ("class", "id", "role")
            )
            self._mark(
                self._open, " ".join(filter(None, map(attributes.get, name_attrs)))
            )

    def _mark(self, element: Element, names: str) -> None:
        """Flag a block-level element as boilerplate or content based on its tag and names."""
        markers = _match_name_words(names, _BOILERPLATE_WORDS) | _match_name_words(
            names, _ADVERT_WORDS
        )
        markers |= {element.tag} & _BOILERPLATE_TAGS
        if markers == {"header"} and element.content:
            element.in_title_area = True
        elif markers and element.tag not in ("html", "body", "main"):
            element.furniture = element
        has_content_name = any(map(_CONTENT_NAME.fullmatch, names.lower().split()))
        if element.tag in ("article", "main") or has_content_name:
            element.content = element
            self.contents.append(element)

    def _close(self, tag: str) -> None:
        while True:
            element = self._open
            if element.box is element and not element.is_unread:
                self._end_block()
            element.blocks = range(element.blocks.start, len(self.blocks))
            self._open = element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            link_density = self._link_chars / sum(map(len, words))
            self.blocks.append(Block(" ".join(words), link_density, self._open.box))
        self._pieces, self._link_chars, self._after_break = [], 0, False
