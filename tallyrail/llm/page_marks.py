"""Resolve each element's boilerplate mark using the structure of the fully parsed page."""

from itertools import accumulate

from tallyrail.llm.page_lines import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    Mark,
    split_name,
)

CONTENT_TAGS = ("article", "main")


def resolve_marks(lines: list[Line], elements: list[Element]) -> None:
    """Clear false-positive boilerplate marks and propagate the rest to descendant elements.

    If the page identifies its content with ``main`` or an ``article`` containing the headline, everything else is
    marked as boilerplate.
    """
    _unmark_wrappers(lines, elements)
    enclosing_content, candidates = {}, []
    for element in elements[1:]:
        content = (
            element
            if element.tag in CONTENT_TAGS
            else enclosing_content.get(element.parent)
        )
        enclosing_content[element] = content
        if element.parent.mark is Mark.FURNITURE:
            element.mark = Mark.FURNITURE
        elif element.mark and (
            content and is_header(element) or _is_heading_anchor(element, lines)
        ):
            element.mark = Mark.NONE
        if (
            content
            and element.tag in ("main", "h1")
            and not element.mark
            and element.end > element.first
        ):
            candidates.append(content)
    for element in elements if candidates else ():
        if (
            element.first < candidates[0].first
            or element.end > candidates[0].end
            or element.first >= candidates[0].end
        ):
            element.mark = Mark.FURNITURE


def is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in element.classes


def self_and_ancestors(element: Element | None) -> list[Element]:
    """Return the element and its ancestors, innermost first."""
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path


def _unmark_wrappers(lines: list[Line], elements: list[Element]) -> None:
    """Unmark layout wrappers: elements containing the main content, or most of the text plus the headline or a menu."""
    char_offsets = [0, *accumulate(len(line.text) for line in lines)]

    def contains_most_text(element: Element) -> bool:
        return (
            2 * (char_offsets[element.end] - char_offsets[element.first])
            > char_offsets[-1]
        )

    def find_first(tag: str) -> Element | None:
        return next((element for element in elements if element.tag == tag), None)

    main = find_first("main")
    headline = find_first("h1")
    for start in (main, headline) if main or headline else (find_first("article"),):
        wraps_content = False
        for element in self_and_ancestors(start):
            wraps_content |= element.tag in CONTENT_TAGS and start.tag != "article"
            may_wrap = element.tag not in BOILERPLATE_TAGS and (
                element.end - element.first > 2 or start.tag == "article"
            )
            if wraps_content or may_wrap and contains_most_text(element):
                element.mark = Mark.NONE
    for element in self_and_ancestors(find_first("nav")):
        if (
            element.tag == "form"
            and not element.classes
            and contains_most_text(element)
        ):
            element.mark = Mark.NONE


def _is_heading_anchor(element: Element, lines: list[Line]) -> bool:
    """An id like "cookie-recipes" on a section with that heading is a link target."""
    words = split_name(element.anchor)
    line = lines[element.first] if element.end > element.first else None
    return (
        len(words) > 1
        and bool(line)
        and line.block.tag in HEADING_TAGS
        and split_name(line.text) == words
    )
