"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Per-line ratios are smoothed, then clustered into dense and sparse lines. The run with the most
dense text identifies the content region, which is expanded to its enclosing block to retain
headings and one-word paragraphs. Link text and text that the markup labels as boilerplate (menus,
adverts, etc.) are excluded from the character counts.
"""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import make_text_udf
from duewatch.llm.html_lines import (
    FLOW_TAGS,
    HEADING_TAGS,
    Block,
    Line,
    tokenize_names,
    parse_lines,
)

_HEADLINE_BONUS = 4
_MAX_LINK_DENSITY = 0.7
# Class name tokens that identify the lead paragraph preceding an article's body.
_LEAD_WORDS = {"abstract", "intro", "lead", "lede", "standfirst"}
# Matches the byline of a user comment, such as "Ana wrote:" or "Ana, 2 days ago".
_BYLINE_PATTERN = re.compile(
    r".{0,60}\b(?:ago|commented|replied|said|says|writes|wrote):?"
)


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add `text`, the article extracted from the full-page `html`, and its code point count `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null pages and pages without an article yield an empty string. `sigma` is the
    smoothing width in lines. Rows are processed independently, so no shuffle is required.
    """

    def extract_batch(html_docs: list[bytes]) -> pa.Array:
        texts = [
            extract_article_text(html.decode(errors="replace"), sigma)
            for html in html_docs
        ]
        return pa.array(texts, pa.string())

    text = make_text_udf(pages.sparkSession, extract_batch, "string")(
        F.col("html").cast("string")
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    lines, blocks = parse_lines(html)
    char_counts = np.array([len(line.text) - line.link_chars for line in lines], float)
    eligible = _non_boilerplate_mask(lines, blocks, char_counts)
    eligible &= ~_block_coverage_mask(_find_comment_threads(lines, blocks), len(lines))
    eligible &= _declared_content_mask(lines, blocks, char_counts * eligible)
    ratios = char_counts * eligible / np.maximum([line.tags for line in lines], 1)
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(np.log1p(ratios), sigma) * (ratios > 0)
    is_dense = smoothed >= cluster_threshold(smoothed)
    selected = eligible & _find_content_region(
        lines, blocks, char_counts * is_dense, eligible
    )
    return "\n".join(
        line.text for line, keep in zip(lines, selected) if keep and not _is_menu(line)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing, with the first and last value continued beyond the ends."""
    radius = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values[
        np.clip(np.arange(-radius, len(values) + radius), 0, len(values) - 1)
    ]
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum, using exact 2-means with the lower centroid fixed at zero.

    Fixing that centroid lets a page containing only article text remain a single cluster.
    """
    descending = np.sort(values)[::-1]
    explained = np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1)
    return descending[np.argmax(explained)]


def _non_boilerplate_mask(
    lines: list[Line], blocks: list[Block], char_counts: np.ndarray
) -> np.ndarray:
    """Flag lines outside boilerplate blocks, exempting page wrappers and article headings."""
    wrappers = _find_page_wrappers(lines, blocks, char_counts)
    boilerplate, article_headers = [], []
    for block in (block for block in blocks if block.furniture):
        if "header" in block.furniture and block.parent.declared:
            article_headers.append(block)
        elif block not in wrappers:
            boilerplate.append(block)
    is_heading = np.array([line.block.tag in HEADING_TAGS for line in lines], bool)
    return ~_block_coverage_mask(boilerplate, len(lines)) & (
        is_heading | ~_block_coverage_mask(article_headers, len(lines))
    )


def _find_page_wrappers(
    lines: list[Line], blocks: list[Block], char_counts: np.ndarray
) -> set[Block]:
    """Find the blocks that wrap the article, even if they are labelled as boilerplate.

    A wrapper either encloses `main` or the first article with a headline, or contains most of the
    page's text along with a headline (or, for a form, the page's navigation).
    """
    headlines = [line.block for line in lines if line.block.tag == "h1"]
    headline_articles = [headline.article for headline in headlines if headline.article]
    wrappers = _with_ancestors(
        [*(b for b in blocks if b.tag == "main"), *headline_articles[:1]]
    )
    wrappers = {
        block for block in wrappers if block.tag not in ("aside", "dialog", "footer")
    }

    with_headline = _with_ancestors(headlines)
    with_content = _with_ancestors([block for block in blocks if block.declared])
    with_navigation = _with_ancestors([block for block in blocks if block.tag == "nav"])
    char_offsets = np.concatenate(([0], np.cumsum(char_counts)))
    for block in (block for block in blocks if block.furniture):
        has_most_text = (
            2 * (char_offsets[block.end] - char_offsets[block.first]) > char_offsets[-1]
        )
        is_masthead = "header" in block.furniture and block not in with_content
        is_page_form = block.tag == "form" and block in with_navigation
        if has_most_text and (
            is_page_form or (block in with_headline and not is_masthead)
        ):
            wrappers.add(block)
    return wrappers


def _find_comment_threads(lines: list[Line], blocks: list[Block]) -> list[Block]:
    """Find unlabelled comments: siblings with the same tag and classes that all start with a byline."""
    sibling_groups = defaultdict(list)
    for block in blocks:
        if block.end - block.first > 1 and block.tag in ("div", "li", "section"):
            sibling_groups[block.parent, block.tag, block.classes].append(block)
    threads = (
        posts
        for posts in sibling_groups.values()
        if len(posts) > 1
        and all(_BYLINE_PATTERN.fullmatch(lines[post.first].text) for post in posts)
    )
    return [post for posts in threads for post in posts]


def _declared_content_mask(
    lines: list[Line], blocks: list[Block], char_counts: np.ndarray
) -> np.ndarray:
    """Flag lines inside `article` and `main` blocks, or all lines if the page has neither.

    Small articles are treated as teasers, not declared content, if the headline is outside them.
    """
    content_blocks = [block for block in blocks if block.tag in ("article", "main")]
    in_content = _block_coverage_mask(content_blocks, len(lines))
    headlines = [i for i in np.flatnonzero(char_counts) if lines[i].block.tag == "h1"]
    is_small = 4 * char_counts[in_content].sum() < char_counts.sum() and all(
        b.tag != "main" for b in content_blocks
    )
    only_teasers = is_small and bool(headlines) and not in_content[headlines].any()
    only_boilerplate = in_content.any() and not char_counts[in_content].any()
    return in_content | (not content_blocks or only_teasers or only_boilerplate)


def _find_content_region(
    lines: list[Line],
    blocks: list[Block],
    dense_chars: np.ndarray,
    eligible: np.ndarray,
) -> np.ndarray:
    """Return a line mask for the block with the most dense text and its continuation blocks."""
    scores = Counter()
    for line_no in np.flatnonzero(dense_chars):
        scores[_get_container(lines[line_no])] += dense_chars[line_no]
    headlines = [i for i in np.flatnonzero(eligible) if lines[i].block.tag == "h1"]
    headline_containers = {
        container
        for i in headlines
        if (container := _get_container(lines[i])).tag not in ("html", "body")
    }
    for container in headline_containers & scores.keys():
        scores[container] *= _HEADLINE_BONUS
    top_block = max(scores, key=scores.get)

    if article := top_block.article:
        # Treat nested articles as comments on the outer article.
        articles = (block for block in blocks if block.tag == "article")
        nested = [block for block in articles if block.parent.article is article]
        region = _block_coverage_mask([article], len(lines)) & ~_block_coverage_mask(
            nested, len(lines)
        )
    elif top_block.tag in ("html", "body"):
        in_container = np.array([_get_container(line) is top_block for line in lines])
        in_flow = in_container & np.array(
            [line.block.tag in FLOW_TAGS or line.block is top_block for line in lines]
        )
        region = (
            in_flow if dense_chars[in_flow].any() else in_container & (dense_chars > 0)
        )
    else:
        match_siblings = (
            top_block.classes
            or top_block.tag == "section"
            or top_block.parent in headline_containers
        )
        sibling_key = match_siblings and (
            top_block.parent,
            top_block.tag,
            top_block.classes,
        )
        siblings = [
            block
            for block in blocks
            if (block.parent, block.tag, block.classes) == sibling_key
        ]
        preceding_siblings = (
            b
            for b in blocks
            if b.parent is top_block.parent and b.end <= top_block.first
        )
        leads = [
            block
            for block in preceding_siblings
            if tokenize_names(block.classes) & _LEAD_WORDS
        ]
        region = _block_coverage_mask([top_block, *siblings, *leads], len(lines))
        if top_block.end - top_block.first == 1:
            region[_find_similarly_wrapped_lines(lines, top_block.first)] = True
        if top_block.parent in headline_containers:
            region |= [
                line.block.tag in FLOW_TAGS and _get_container(line) is top_block.parent
                for line in lines
            ]

    preceding_headlines = [
        line_no for line_no in headlines if line_no < region.argmax()
    ]
    if preceding_headlines and not region[headlines].any():
        region[preceding_headlines[-1]] = True
    return region


def _get_container(line: Line) -> Block:
    """Return the container whose running text includes this line."""
    block = line.block
    if block.end - block.first == 1 and block.tag in ("div", "td", "center"):
        block = block.parent
    return block.container


def _find_similarly_wrapped_lines(lines: list[Line], line_no: int) -> list[int]:
    """Find sibling lines with the same wrappers, for pages that wrap each paragraph separately.

    Wrappers without a class are a weak signal, so they only count if all other siblings are headings.
    """
    signature = parent, wrappers = _get_wrapper_signature(lines[line_no])
    siblings = range(parent.first, parent.end)
    matches = {i for i in siblings if _get_wrapper_signature(lines[i]) == signature}
    headings = {i for i in siblings if lines[i].block.tag in HEADING_TAGS}
    fills_parent = len(matches | headings) == len(siblings) and parent.tag not in (
        "html",
        "body",
    )
    if len(matches) > 2 and fills_parent:
        return list(siblings)
    return list(matches) if any(classes for _, classes in wrappers) else []


def _get_wrapper_signature(line: Line) -> tuple[Block, list[tuple[str, str]]]:
    """Return the nearest multi-line ancestor and the (tag, classes) of each wrapper below it."""
    block, wrappers = line.block, []
    while block.parent and block.end - block.first == 1:
        wrappers.append((block.tag, block.classes))
        block = block.parent
    return block, wrappers


def _with_ancestors(blocks: list[Block]) -> set[Block]:
    visited = set()
    for block in blocks:
        while block and block not in visited:
            visited.add(block)
            block = block.parent
    return visited


def _is_menu(line: Line) -> bool:
    if line.block.tag == "p":
        return line.is_link_row
    return (
        line.block.tag not in HEADING_TAGS
        and line.link_chars > _MAX_LINK_DENSITY * len(line.text)
    )


def _block_coverage_mask(blocks: list[Block], n_lines: int) -> np.ndarray:
    depth_deltas = np.zeros(n_lines + 1, np.int64)
    for block in blocks:
        depth_deltas[block.first] += 1
        depth_deltas[block.end] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0
