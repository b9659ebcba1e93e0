"""Extract one line of text per block element from a web page, using the standard library's HTML parser.

Lines are split at block boundaries rather than source newlines, so minified pages parse like any other.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags: prose elements, then tables and other containers.
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption summary".split()
)
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | TABLE_TAGS
    | set(
        "address article aside body center details dialog div fieldset footer form header hgroup hr main menu nav "
        "section".split()
    )
)
# Void elements have no end tag. The content of skipped elements is never extracted.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")}

# Boilerplate is detected by tag, ARIA role, or keywords in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# These can be false positives in compound names such as "side-effects", "related-work" or "nav-open".
_AMBIGUOUS_WORDS = frozenset(
    "banner copyright foot footer header menu modal nav navbar navigation notice related share sharing side sidebar "
    "social widget".split()
)
_BOILERPLATE_WORDS = _AMBIGUOUS_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus gdpr masthead newsletter pager pagination popup promo replies reply signup sponsor "
    "sponsored subscribe toolbar topbar".split()
)
# Classes with these prefixes describe the layout or topic, e.g. "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# The parser rejects character references with thousands of digits. Eight significant digits already exceed Unicode.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{100})0*([0-9]{1,8})[0-9]*")
_CHARACTERS_PER_FEED = 1 << 20


class Mark(IntEnum):
    """An element's classification based on its markup: unmarked, possible boilerplate, or boilerplate."""

    NONE = 0
    DOUBTFUL = 1
    FURNITURE = 2


@dataclass(eq=False, slots=True)
class Element:
    """A block-level or marked element spanning lines ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str
    parent: "Element | None"
    first: int
    end: int = 0
    mark: Mark = Mark.NONE
    anchor: str = ""


@dataclass(slots=True)
class Line:
    """A block's ``text``, its ``linked`` character count, and the number of ``tags`` since the previous line.

    ``has_own_words`` is false if all words are link text. ``element`` is the innermost element containing the whole
    line.
    """

    text: str
    linked: int
    has_own_words: bool
    tags: int
    block: Element
    element: Element


def shorten_char_references(markup: str) -> str:
    """Shorten overlong numeric character references without changing the characters they represent."""
    return _OVERLONG_REFERENCE.sub(r"&#\1", markup)


def split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Return the visible lines and the elements in document order, starting with a synthetic root element.

    Accepts any string, including malformed HTML. Unclosed elements end with their parent or the page, and an unclosed
    link ends at the next link. Unmatched end tags are ignored, except ``</p>``, which breaks the line as in a browser.
    """
    parser = _LineParser()
    html = shorten_char_references(html)
    for start in range(0, len(html), _CHARACTERS_PER_FEED):
        parser.feed(html[start : start + _CHARACTERS_PER_FEED])
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", "", None, 0)]
        # Stack of tracked open elements, each with the parser state to restore when it closes.
        self._open: list[tuple[str, Element, Element, bool, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._block = self._element = self.elements[0]
        self._is_hidden = self._in_link = self._has_own_words = False
        self._holder: Element | None = None
        self._parts: list[str] = []
        self._linked = self._tags = self._breaks = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                if self._is_hidden and self._open[-1][0] in _SKIPPED_TAGS:
                    break
                self._leave(self._block.tag)
            if not self._is_hidden:
                self._end_line()
        elif tag == "br" and not self._is_hidden:
            self._parts.append(" ")
            self._breaks += 1
            if self._breaks > 1 and self._block.tag not in PROSE_TAGS:
                self._end_line()
        elif tag == "a" and self._open and self._open[-1][0] == "a":
            self._leave("a")
        self._tags += 1
        if tag not in _VOID_TAGS and tag not in ("html", "head"):
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._leave(tag)
        elif tag == "p" and not self._is_hidden:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._is_hidden:
            self._parts.append(data)
            if not data.isspace():
                self._breaks = 0
                self._linked += len(" ".join(data.split())) if self._in_link else 0
                self._has_own_words = (
                    self._has_own_words
                    or not self._in_link
                    and any(map(str.isalnum, data))
                )
                self._holder = (
                    self._element
                    if self._holder in (None, self._element)
                    else self._block
                )

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment regardless of what follows, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Drop an unterminated tag or comment at the end of the input, as browsers do.
        if self.rawdata == "<" or not self.rawdata.startswith("<"):
            super().close()
        while self._open:
            self._leave(self._open[-1][0])
        self._end_line()
        self._block.end = len(self.lines)

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        self._open.append(
            (tag, self._block, self._element, self._is_hidden, self._in_link)
        )
        self._open_tags[tag] += 1
        self._is_hidden |= (
            tag in _SKIPPED_TAGS
            or bool(attributes)
            and tag != "body"
            and _is_hidden(attributes)
        )
        self._in_link |= tag == "a" and "href" in attributes
        # Syntax highlighters use classes like "comment" that don't indicate boilerplate.
        is_code = tag not in BLOCK_TAGS and (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        mark = (
            Mark.NONE
            if is_code or tag in ("body", "main")
            else _classify_element(tag, attributes)
        )
        if mark or tag in BLOCK_TAGS:
            self._element = Element(
                tag, attributes.get("class", ""), self._element, len(self.lines)
            )
            self._element.mark, self._element.anchor = mark, attributes.get("id", "")
            self.elements.append(self._element)
        if tag in BLOCK_TAGS:
            self._block = self._element

    def _leave(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block, element, self._is_hidden, self._in_link = (
                self._open.pop()
            )
            self._open_tags[closed_tag] -= 1
            if block is not self._block and not self._is_hidden:
                self._end_line()
            if element is not self._element:
                self._element.end = len(self.lines)
            self._block, self._element = block, element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text,
                    self._linked,
                    self._has_own_words,
                    self._tags,
                    self._block,
                    self._holder,
                )
            )
            self._tags = 0
        self._parts, self._linked, self._has_own_words, self._holder = (
            [],
            0,
            False,
            None,
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _classify_element(tag: str, attributes: dict[str, str]) -> Mark:
    if (
        tag in BOILERPLATE_TAGS
        or tag == "form"
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return Mark.FURNITURE
    # Ignore heading ids, which are slugs of the heading text.
    names = (
        f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}"
        if attributes
        else ""
    )
    return max(map(_classify_name, names.split()), default=Mark.NONE)


def _classify_name(name: str) -> Mark:
    words = split_name(name)
    keywords = _BOILERPLATE_WORDS.intersection(words)
    if not keywords or not _QUALIFIERS.isdisjoint(words[:-1]):
        return Mark.NONE
    return (
        Mark.DOUBTFUL
        if keywords <= _AMBIGUOUS_WORDS and keywords != set(words)
        else Mark.FURNITURE
    )
