"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

Prose has many characters per tag, while boilerplate has few. Each line's ratio is down-weighted by markup hints. The
ratios are smoothed with a Gaussian kernel to suppress isolated sentences among menus, then clustered into content and
boilerplate. Smoothing blurs region boundaries, so each region is then expanded to its containing element.
"""

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.batches import apply_scalar_udf
from eventlens.llm.corpus import valid_utf8_or_empty
from eventlens.llm.html_lines import DECLARED_WEIGHT, HEADING_TAGS, Line, parse_lines

_SIGMA_LINES = 1.0
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / _SIGMA_LINES) ** 2)
# Cap on characters per tag. This is clearly prose, and higher ratios would make other paragraphs look like boilerplate.
_PROSE_RATIO = 120
# Weight of text outside <article> and <main> on pages that use those elements for their content.
_OUTSIDE_STORY_WEIGHT = 0.02
# Number of consecutive lines without prose that count as a menu.
_MENU_LINES = 3


def extract_main_text(
    pages: DataFrame, html_col: str = "html", keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return each row's `keep` columns and its article `text`, with blocks in page order separated by blank lines.

    Parses the whole page, even if long or malformed, without a shuffle. Null, empty and boilerplate-only pages yield
    an empty string. An unterminated tag or comment hides the rest of the page, as in a browser. If menus separate
    sections of equal length and different structure with no headline, the first is treated as the article. Duplicate
    rows are preserved, and empty input returns no rows.
    """
    return pages.select(
        *keep,
        apply_scalar_udf(valid_utf8_or_empty(html_col), main_text, pa.string()).alias(
            "text"
        ),
    )


def main_text(html: str) -> str:
    lines = parse_lines(html)
    char_counts = np.array(
        [
            0 if _is_link_line(line) else len(line.text) - line.n_link_chars
            for line in lines
        ]
    )
    weights = np.array([line.weight for line in lines])
    if not char_counts[weights > DECLARED_WEIGHT].any():
        return ""
    weights *= _story_weights(lines, char_counts * weights)
    ratios = weights * np.minimum(
        _PROSE_RATIO, char_counts / np.maximum(1, [line.n_tags for line in lines])
    )
    scores = np.sqrt(smooth(ratios))
    # Exclude lines at the blurred edge of a region, which only reach the threshold because of their neighbours.
    in_region = np.minimum(scores, np.sqrt(ratios)) >= two_means_threshold(scores)
    content = _select_article_lines(
        lines, char_counts * weights, in_region & (ratios > 0)
    )
    return "\n\n".join(
        line.text for line in _expand_to_elements(lines, weights, content)
    )


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing to the per-line ratios, renormalising the kernel at the edges."""
    centre = slice(len(_KERNEL) // 2, len(_KERNEL) // 2 + len(ratios))
    return (
        np.convolve(ratios, _KERNEL)[centre]
        / np.convolve(np.ones(len(ratios)), _KERNEL)[centre]
    )


def two_means_threshold(values: np.ndarray) -> float:
    """Return the 2-means cluster threshold. One centroid is fixed at zero so that a prose-only page is not split."""
    threshold = 0.0
    while (midpoint := values[values >= threshold].mean() / 2) > threshold:
        threshold = midpoint
    return threshold


def _story_weights(lines: list[Line], prose_chars: np.ndarray) -> np.ndarray:
    """Down-weight lines outside <article> (falling back to <main>) if it contains a headline or most of the prose."""
    story_tags = [
        (
            line.block.story.tag
            if line.block.story and line.weight > DECLARED_WEIGHT
            else ""
        )
        for line in lines
    ]
    title_tag = (
        "h1"
        if any(line.block.tag == "h1" and line.weight == 1 for line in lines)
        else "h2"
    )
    for tags in ({"article"}, set(story_tags) - {""}):
        is_inside = np.array([tag in tags for tag in story_tags])
        has_title = any(
            line.block.tag == title_tag for line in compress(lines, is_inside)
        )
        if prose_chars[is_inside].sum() > (0 if has_title else prose_chars.sum() / 2):
            return np.where(is_inside, 1, _OUTSIDE_STORY_WEIGHT)
    return np.ones(len(lines))


def _select_article_lines(
    lines: list[Line], prose_chars: np.ndarray, in_region: np.ndarray
) -> list[int]:
    """Return the line indices of all content regions, except those across a menu and structured unlike the article.

    This drops unmarked user comments. Menus split the page into sections, and the article is the section with the
    headline or, failing that, the most prose. There is no minimum region size.
    """
    indices = np.flatnonzero(in_region)
    menu_ends = (
        np.convolve(prose_chars == 0, np.ones(_MENU_LINES))[: len(lines)] == _MENU_LINES
    )
    sections = np.cumsum(menu_ends)
    section_sizes = np.bincount(
        sections[indices], prose_chars[indices], sections[-1] + 1
    )
    titled = (
        section
        for line, section in zip(lines, sections, strict=True)
        if line.block.tag == "h1" and line.weight
    )
    main_section = next(
        (section for section in titled if section_sizes[section]),
        section_sizes.argmax(),
    )
    signatures = {
        lines[i].block.holder.build for i in indices if sections[i] == main_section
    }
    return [
        i
        for i in indices
        if lines[i].block.story or lines[i].block.holder.build in signatures
    ]


def _expand_to_elements(
    lines: list[Line], weights: np.ndarray, content: list[int]
) -> list[Line]:
    """Return all lines of the content's containers, the unmarked lines between them, and the preceding headline."""
    containers = {lines[i].block.holder for i in content}
    weight_threshold = weights[content].max()
    indices = [
        i
        for i, line in enumerate(lines)
        if line.block.holder in containers and _can_be_boundary(line)
    ]
    titles = [
        line
        for line in lines[max(0, indices[0] - 3) : indices[0]]
        if line.block.tag == "h1" and line.weight == 1
    ]
    body = [
        line
        for line, weight in zip(
            lines[indices[0] : indices[-1] + 1], weights[indices[0] :], strict=False
        )
        if (weight >= weight_threshold or weight and line.block.holder in containers)
        and not _is_menu_item(line)
    ]
    return body if body[0].block.tag == "h1" else titles[-1:] + body


def _can_be_boundary(line: Line) -> bool:
    """Check if a line can start or end the text. Links qualify only in a title, a sentence or an <article>."""
    if not _is_link_line(line):
        return line.weight > 0
    block = line.block
    is_title = block.tag in HEADING_TAGS and block.first_line == block.parent.first_line
    is_sentence = block.tag == "p" and line.n_link_chars < 0.9 * len(line.text)
    return line.weight > 0 and (
        is_title or is_sentence or block.holder.tag == "article"
    )


def _is_menu_item(line: Line) -> bool:
    block = line.block
    return (
        _is_link_line(line)
        and not block.story
        and block.tag not in (*HEADING_TAGS, "p", "pre", "td", "th")
    )


def _is_link_line(line: Line) -> bool:
    return line.n_link_chars > 0.6 * len(line.text)
