"""Main-text extraction from web pages using text-to-tag ratios (based on Weninger et al., 2010).

Prose has many characters per tag, while boilerplate has few. Per-line ratios are smoothed with a
Gaussian kernel, and two-means clustering picks a threshold for each page. Runs of lines above it form
content regions, which are expanded to their containers to include headings and short paragraphs.
Links and elements marked up as menus, adverts or comments do not count as text. On pages without
such markup, prose that is separate from the title and the main region is excluded.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from callboard.llm.batches import map_texts
from callboard.llm.html_lines import HEADING_TAGS, Line, parse_lines

_MAX_LINK_DENSITY = 0.6
# Minimum text in a region relative to the page's largest, and in a container relative to its region's largest.
_MIN_REGION_RATIO = 0.3
# A boilerplate element is treated as an article if it has a title, this much prose, and most of the page's prose.
_MIN_WRAPPED_CHARS = 400


def main_text(html: Column | str, sigma: float = 1.0) -> Column:
    """Extract each page's article as blocks joined by blank lines; empty if the page is null or has no article.

    ``sigma`` is the standard deviation of the smoothing kernel, in lines.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                "\n\n".join(extract_content_blocks(page, sigma))
                for page in pages.to_pylist()
            ],
            pa.string(),
        )

    return map_texts(html, "string", extract_batch)


def extract_content_blocks(html: str, sigma: float = 1.0) -> list[str]:
    """Return the text blocks of a page's article in document order."""
    lines = _unwrap_article(parse_lines(html))
    eligible = _eligibility_mask(lines)
    if not any(eligible):
        return []
    char_counts = np.array([_count_non_link_chars(line) for line in lines]) * eligible
    # Use a log scale so that one huge paragraph cannot push ordinary ones into the lower cluster.
    ratios = gaussian_smooth(
        np.log1p(char_counts / [max(line.tags, 1) for line in lines]), sigma
    )
    is_dense = (ratios >= two_means_threshold(ratios[eligible])) & eligible
    regions = [
        list(run)
        for dense, run in groupby(range(len(lines)), is_dense.__getitem__)
        if dense
    ]
    min_chars = _MIN_REGION_RATIO * max(char_counts[region].sum() for region in regions)
    core_indices = [
        i
        for region in regions
        if char_counts[region].sum() >= min_chars
        for i in _trim_region(region, lines, char_counts)
    ]
    return [
        lines[i].text
        for i in _expand_to_containers(
            _filter_by_title_container(core_indices, lines, char_counts),
            lines,
            eligible,
        )
    ]


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Compute a Gaussian moving average with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-((np.arange(-radius, radius + 1) / sigma) ** 2) / 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(ratios: np.ndarray) -> float:
    """Return the two-means clustering threshold, with the boilerplate centroid fixed at 0."""
    threshold = 0.0
    while (next_threshold := ratios[ratios >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _count_non_link_chars(line: Line) -> float:
    return len(line.text) * (1 - line.link_share)


def _unwrap_article(lines: list[Line]) -> list[Line]:
    """Reclassify an article whose wrapper looks like boilerplate, such as a form or a ``content-sidebar-wrap``."""
    frames_with_title = {line.frame for line in lines if line.element == "h1"}
    if (
        not frames_with_title
        or 0 in frames_with_title
        or any(line.article and not line.frame for line in lines)
    ):
        return lines
    chars_by_frame = Counter()
    for line in lines:
        chars_by_frame[line.frame] += _count_non_link_chars(line)
    wrapper, wrapper_chars = chars_by_frame.most_common(1)[0]
    if wrapper not in frames_with_title or wrapper_chars < max(
        _MIN_WRAPPED_CHARS, chars_by_frame.total() / 2
    ):
        return lines
    return [line._replace(frame=0) if line.frame == wrapper else line for line in lines]


def _eligibility_mask(lines: list[Line]) -> list[bool]:
    """Flag candidate content lines. If the page marks up an article containing prose, only its lines qualify."""
    is_prose = [
        not line.frame and line.link_share <= _MAX_LINK_DENSITY for line in lines
    ]
    is_article_prose = [
        prose and line.article > 0 for prose, line in zip(is_prose, lines)
    ]
    return is_article_prose if any(is_article_prose) else is_prose


def _trim_region(
    region: list[int], lines: list[Line], char_counts: np.ndarray
) -> list[int]:
    """Trim the small containers that smoothing added at the edges of a region."""
    container_chars = _chars_by_container(region, lines, char_counts)
    min_chars = _MIN_REGION_RATIO * max(container_chars.values())
    retained_indices = [
        i for i in region if container_chars[lines[i].containers] >= min_chars
    ]
    return list(range(retained_indices[0], retained_indices[-1] + 1))


def _filter_by_title_container(
    core_indices: list[int], lines: list[Line], char_counts: np.ndarray
) -> list[int]:
    """Keep core lines under the lowest common ancestor of the title and the main container (the one with most text).

    Lines in containers of the same kind as the main one are also kept, because they continue the article.
    """
    main_container = _chars_by_container(core_indices, lines, char_counts).most_common(
        1
    )[0][0]
    last_index = max(i for i in core_indices if lines[i].containers == main_container)
    title_indices = [
        i for i in range(last_index) if lines[i].element == "h1" and not lines[i].frame
    ]
    if not title_indices:
        return core_indices
    ancestor_depth = min(
        line.shared_depth for line in lines[title_indices[0] + 1 : last_index + 1]
    )
    subtree_ids = np.cumsum([line.shared_depth < ancestor_depth for line in lines])
    return [
        i
        for i in core_indices
        if subtree_ids[i] == subtree_ids[last_index]
        or lines[i].kind == lines[last_index].kind
    ]


def _chars_by_container(
    indices: list[int], lines: list[Line], char_counts: np.ndarray
) -> Counter:
    totals = Counter()
    for i in indices:
        totals[lines[i].containers] += char_counts[i]
    return totals


def _expand_to_containers(
    core_indices: list[int], lines: list[Line], eligible: list[bool]
) -> list[int]:
    """Extend the core with lines in the same container or article. Directly under the body, only prose is added."""
    core_set = set(core_indices)
    containers = {lines[i].containers[0] for i in core_indices}
    ancestor_ids = (containers | {lines[i].article for i in core_indices}) - {0}

    def should_include(i: int, line: Line) -> bool:
        if i in core_set or not ancestor_ids.isdisjoint(
            [*line.containers, line.article]
        ):
            return True
        if (
            line.element in HEADING_TAGS
            and i + 1 in core_set
            or line.element == "h1"
            and eligible[i]
        ):
            return True
        return line.containers[0] in containers and (
            line.element != "body" or core_indices[0] < i < core_indices[-1]
        )

    candidate_indices = [
        i for i, line in enumerate(lines) if not line.frame and should_include(i, line)
    ]
    prose_indices = [i for i in candidate_indices if eligible[i]]

    def is_title_or_inner_paragraph(i: int) -> bool:
        """Check for a title or a paragraph between prose lines; these are kept regardless of link density."""
        return lines[i].element == "h1" or (
            lines[i].element == "p" and prose_indices[0] < i < prose_indices[-1]
        )

    return [
        i for i in candidate_indices if eligible[i] or is_title_or_inner_paragraph(i)
    ]
