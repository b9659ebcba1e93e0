"""Main text extraction from web pages using text-to-tag ratios.

Articles have a high text-to-tag ratio, while menus and ads have a low one. Each line's ratio is smoothed over its
neighbours, lines are clustered into dense and sparse, and runs of dense lines form the content regions (based on
Weninger et al., "CETR: Content Extraction via Tag Ratios", 2010). Every block within a region is kept.

Ratios alone can't distinguish an article from long comments below it. The article is therefore limited to the regions
from its headline to the end of the element containing most of them, and anything the markup clearly identifies as
boilerplate is treated as having no text.
"""

from collections import Counter
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from tallyrail.llm.columns import add_struct_fields, column, null_to_empty
from tallyrail.llm.page_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Element,
    Line,
    Mark,
    parse_page,
)
from tallyrail.llm.page_marks import (
    CONTENT_TAGS,
    is_header,
    self_and_ancestors,
    resolve_marks,
)
from tallyrail.llm.workers import configure_arrow_batch_size

SMOOTHING_SIGMA = 1.0
# Smoothing inflates adjacent lines, so a region's edge lines need a raw ratio of at least this share of the threshold.
EDGE_FRACTION = 0.5
# Multiplier applied to a line's ratio for each boilerplate mark.
_MARK_WEIGHTS = {Mark.NONE: 1.0, Mark.DOUBTFUL: 0.5, Mark.FURNITURE: 0.0}
# Score multiplier for the container of the first dense text after the headline, and for elements with a content tag.
_HEADLINE_WEIGHT = 4


def extract_main_text(
    pages: DataFrame, html_column: str = "html", sigma: float = SMOOTHING_SIGMA
) -> DataFrame:
    """Add a ``text`` column of the article's blocks in page order, separated by blank lines, with whitespace collapsed.

    The text is empty if the page is null, empty or has no article. Malformed HTML is parsed on a best-effort basis.
    Ties between candidate articles go to the first. Each page is processed in full and independently, in time linear in
    its length. No shuffle is needed.
    """
    configure_arrow_batch_size(pages.sparkSession)

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py(), sigma) for html in htmls], pa.string())

    return add_struct_fields(
        pages, struct(extract(null_to_empty(column(html_column))).alias("text"))
    )


def main_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    lines, elements = parse_page(html)
    resolve_marks(lines, elements)
    marked = _nearest_marked_ancestors(lines, elements)
    ratios = np.array(
        [
            text_to_tag_ratio(line) * _MARK_WEIGHTS[element.mark]
            for line, element in zip(lines, marked)
        ]
    )
    if not ratios.any():
        return ""
    is_dense = find_content_regions(ratios, sigma).tolist()
    is_content = _non_boilerplate_mask(lines, marked, is_dense)
    article = _select_article_lines(
        *(list(compress(values, is_content)) for values in (lines, marked, is_dense))
    )
    return "\n\n".join(line.text for line in article)


def text_to_tag_ratio(line: Line) -> float:
    """Return the number of text characters per tag, excluding anchor text."""
    return max(len(line.text) - line.linked, 0) / max(line.tags, 1)


def find_content_regions(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return a mask of the runs of lines whose smoothed ratios reach the threshold. The densest line always counts."""
    smoothed = smooth(ratios, sigma)
    threshold = cluster_threshold(smoothed)
    in_run = (smoothed >= threshold) | (ratios == ratios.max())
    is_edge = in_run & (ratios >= EDGE_FRACTION * threshold)
    positions = np.arange(1, len(ratios) + 1)

    def follows_edge(direction: int) -> np.ndarray:
        last_edge, last_gap = (
            np.maximum.accumulate(positions * mask[::direction])
            for mask in (is_edge, ~in_run)
        )
        return (last_edge > last_gap)[::direction]

    return follows_edge(1) & follows_edge(-1)


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing to the ratios, with zero padding at both ends of the page."""
    radius = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(smoothed: np.ndarray) -> float:
    """Return the midpoint between the centroids of the 2-means split that minimizes within-cluster variance.

    A square root transform stops one huge paragraph from forming its own cluster. Padding with one zero per line
    anchors the lower cluster, so that a page containing only content isn't split in two.
    """
    sorted_ratios = np.concatenate([np.zeros(len(smoothed)), np.sort(smoothed)])
    prefix_sums = np.cumsum(np.sqrt(sorted_ratios))
    n_lower = np.arange(1, len(sorted_ratios))
    n_upper = len(sorted_ratios) - n_lower
    lower_means = prefix_sums[:-1] / n_lower
    upper_means = (prefix_sums[-1] - prefix_sums[:-1]) / n_upper
    best_split = (n_lower * n_upper * (upper_means - lower_means) ** 2).argmax()
    return ((lower_means[best_split] + upper_means[best_split]) / 2) ** 2


def _nearest_marked_ancestors(
    lines: list[Line], elements: list[Element]
) -> list[Element]:
    """Return each line's nearest enclosing element with a boilerplate mark, falling back to the root."""
    nearest: dict[Element, Element] = {}
    for element in elements:
        maps_to_self = (
            element.mark or not element.parent or element.parent.mark is Mark.FURNITURE
        )
        nearest[element] = element if maps_to_self else nearest[element.parent]
    return [nearest[line.element] for line in lines]


def _non_boilerplate_mask(
    lines: list[Line], marked: list[Element], is_dense: list[bool]
) -> list[bool]:
    """Return a mask of non-boilerplate lines. A ``DOUBTFUL`` element is kept if it has dense text or is all prose."""
    dense_cumsum = [
        0,
        *accumulate(
            dense and text_to_tag_ratio(line) > 0
            for line, dense in zip(lines, is_dense)
        ),
    ]
    non_prose_cumsum = [0, *accumulate(not _is_prose(line) for line in lines)]

    def is_content(element: Element) -> bool:
        first, end = element.first, element.end
        return (
            dense_cumsum[end] > dense_cumsum[first]
            or non_prose_cumsum[end] == non_prose_cumsum[first]
        )

    return [
        not element.mark or element.mark is Mark.DOUBTFUL and is_content(element)
        for element in marked
    ]


def _select_article_lines(
    lines: list[Line], marked: list[Element], is_dense: list[bool]
) -> list[Line]:
    """Return the headline, the article's content regions, and any short paragraphs next to or between them."""
    content_element = _find_content_element(lines, marked, is_dense)
    first, end = _find_article_bounds(content_element, lines)
    headline = _find_headline(lines, content_element, is_dense.index(True, first, end))
    first = first if headline is None else headline
    dense_indices = [i for i in range(first, end) if is_dense[i]]
    start, stop = dense_indices[0], dense_indices[-1] + 1
    while start > first and _is_prose(lines[start - 1]):
        start -= 1
    while stop < end and _is_prose(lines[stop]):
        stop += 1
    # Between regions, drop only runs of two or more sparse non-prose blocks, such as a menu.
    is_content = [
        True,
        *(is_dense[i] or _is_prose(lines[i]) for i in range(start, stop)),
        True,
    ]
    body = [
        line
        for i, line in enumerate(lines[start:stop])
        if is_content[i + 1] or is_content[i] and is_content[i + 2]
    ]
    return (
        [lines[headline], *body] if headline is not None and headline < start else body
    )


def _find_content_element(
    lines: list[Line], marked: list[Element], is_dense: list[bool]
) -> Element:
    """Return the element with the highest dense text score.

    Each line adds its full score to its container and half to the container's parent. An article therefore outscores a
    longer comment thread, where each comment has its own container.
    """
    headline = next(
        (i for i, line in enumerate(lines) if line.block.tag == "h1"), len(lines)
    )
    dense_indices = list(compress(range(len(lines)), is_dense))
    unmarked_indices = [i for i in dense_indices if not marked[i].mark]
    lead_index = next((i for i in unmarked_indices if i > headline), None)
    container_cache: dict[Element, Element] = {}
    scores: Counter[Element] = Counter()
    for line in map(
        lines.__getitem__, dense_indices if lead_index is None else unmarked_indices
    ):
        container = _holder(line.block, container_cache)
        scores[container] += len(line.text) - line.linked
        if container.parent:
            scores[container.parent] += (len(line.text) - line.linked) / 2
    lead = (
        None
        if lead_index is None
        else _holder(lines[lead_index].block, container_cache)
    )
    return max(
        scores,
        key=lambda el: scores[el]
        * (_HEADLINE_WEIGHT if el is lead or el.tag in CONTENT_TAGS else 1),
    )


def _find_article_bounds(content: Element, lines: list[Line]) -> tuple[int, int]:
    """Return the half-open line range of the enclosing ``article``, or else of ``content`` and its similar siblings."""
    article = next(
        (
            element
            for element in self_and_ancestors(content)
            if element.tag == "article"
        ),
        None,
    )
    signature = (
        (content.parent, content.tag, content.classes)
        if not article and (content.classes or content.tag == "section")
        else None
    )
    included: dict[Element | None, bool] = {None: False, article or content: True}
    for line in lines:
        path, element = [], line.block
        while element not in included:
            path.append(element)
            element = element.parent
        for element in reversed(path):
            included[element] = (
                included[element.parent]
                or (element.parent, element.tag, element.classes) == signature
            )
    indices = [i for i, line in enumerate(lines) if included[line.block]]
    return indices[0], indices[-1] + 1


def _find_headline(lines: list[Line], content: Element, first_dense: int) -> int | None:
    """Return the index of the nearest heading at or before ``first_dense``, or of an earlier higher-level heading.

    The search has no distance limit. Once it passes a link-only line, a heading must share a page section with
    ``content``, unless it is an ``h1`` and no headline has been found yet.
    """
    ancestors = self_and_ancestors(content)
    sections = [
        element
        for element in ancestors
        if element.end - element.first < ancestors[-1].end
    ]
    headline, is_beyond_links = None, False
    for i in reversed(range(first_dense + 1)):
        block = lines[i].block
        if block.tag in HEADING_TAGS and (
            headline is None or block.tag < lines[headline].block.tag
        ):
            in_scope = (
                not is_beyond_links or sections and sections[-1].first <= block.first
            )
            headline = (
                i if in_scope or headline is None and block.tag == "h1" else headline
            )
        is_beyond_links |= not lines[i].has_own_words and block.tag not in HEADING_TAGS
    return headline


def _is_prose(line: Line) -> bool:
    """Return whether a line is a heading, or paragraph-like text that is neither a bare link nor a byline."""
    block = line.block
    is_prose = (
        block.tag in PROSE_TAGS
        or block.tag in TABLE_TAGS
        or block.end - block.first > 1
    )
    is_link = line.linked and not line.has_own_words
    is_byline = block.parent and is_header(block.parent)
    return block.tag in HEADING_TAGS or is_prose and not is_link and not is_byline


def _holder(block: Element, cache: dict[Element, Element]) -> Element:
    """Return the nearest container of paragraphs. Results are memoized in ``cache``, so no path is traversed twice."""
    path = []
    while block not in cache and block.parent and block.tag not in CONTENT_TAGS:
        if block.tag not in PROSE_TAGS and block.end - block.first > 1:
            break
        path.append(block)
        block = block.parent
    container = cache.get(block, block)
    cache.update(dict.fromkeys(path, container))
    return container
