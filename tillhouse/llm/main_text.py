"""Main content extraction from web pages using tag-path ratios (based on Wu et al., 2013).

An article's blocks share a few root-to-leaf tag paths with high text and punctuation counts, both
in total and per block. These metrics are aggregated per path, smoothed over the path tree so that
headings and lists are boosted by neighbouring paragraphs, fused into one score, and compared with
the page's highest-scoring path.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import add_batch_columns, sanitize_text
from tillhouse.llm.furniture import find_boilerplate_paths
from tillhouse.llm.html_blocks import (
    HEADING_TAGS,
    LANDMARK_TAGS,
    Block,
    Page,
    TagPath,
    get_first_position_by_subtree,
    parse_page,
    sum_by_subtree,
)

# Tags that directly contain prose, and tags that group prose inside an article.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
GROUPING_TAGS = frozenset("blockquote dd dl figure hgroup li ol table tr ul".split())

# A path whose fraction of non-link text is below this is treated as navigation.
MIN_NON_LINK_RATIO = 0.4
# Decay factor applied when a metric propagates to a loosely related path.
DAMPING = 0.2
# Weights for total text, text per block, total punctuation and punctuation per block.
FUSION_WEIGHTS = (0.45, 0.2, 0.25, 0.1)
# Maximum number of blocks by which the headline may precede the first selected block.
MAX_HEADLINE_DISTANCE = 3

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")

PathMetrics = tuple[float, float, float, float]


def extract_main_text(
    pages: DataFrame, html: str = "html", threshold: float = 0.6
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, in order and joined by blank lines.

    A path is selected if its score is at least ``threshold`` times the page's highest score, so
    tied paths are kept or dropped together. Null or empty HTML, and pages with only navigation and
    boilerplate, give an empty string. Pages are processed independently and without truncation, so
    duplicate rows give duplicate results and empty input gives an empty result. Existing columns
    pass through, except that one named ``text`` is replaced.
    """

    def extract_batches(batches: Iterator[pa.Array]):
        for batch in batches:
            yield [
                [
                    extract_article_text(page_html, threshold)
                    for page_html in batch.to_pylist()
                ]
            ]

    return add_batch_columns(pages, sanitize_text(html), "text string", extract_batches)


def extract_article_text(html: str, threshold: float = 0.6) -> str:
    """Extract the article text from a single HTML page."""
    page = parse_page(html)
    boilerplate_paths = find_boilerplate_paths(page)
    content_blocks = [
        block for block in page.blocks if block.path not in boilerplate_paths
    ]
    blocks = _remove_navigation(content_blocks)
    if not blocks:
        return ""
    headline_paths = _find_headline_paths(blocks, page)
    tree = _PathTree(page.paths, blocks, headline_paths)
    scores = {path: _fuse_scores(metrics) for path, metrics in tree.smoothed().items()}
    min_score = threshold * max(scores.values())
    keep_mask = [scores[block.path] >= min_score for block in blocks]
    # The headline and lead paragraph are often just outside the article body's container.
    first_index = keep_mask.index(True)
    for index in range(
        first_index - 1, max(first_index - MAX_HEADLINE_DISTANCE, 0) - 1, -1
    ):
        if blocks[index].path in headline_paths:
            keep_mask[index:first_index] = [
                block.path.tag in PROSE_TAGS for block in blocks[index:first_index]
            ]
            break
    selected = [block for block, keep in zip(blocks, keep_mask) if keep]
    return "\n\n".join(
        block.text for block in _add_enclosed_links(selected, content_blocks)
    )


def _fuse_scores(metrics: PathMetrics) -> float:
    """Return the weighted geometric mean of the metrics."""
    return math.prod(value**weight for value, weight in zip(metrics, FUSION_WEIGHTS))


def _remove_navigation(blocks: list[Block]) -> list[Block]:
    """Drop blocks on paths with high link density.

    Unnamed divs are evaluated individually because unrelated ones can share a path.
    """

    def get_group_key(block: Block) -> Block | TagPath:
        return block if block.path.tag == "div" and not block.path.names else block.path

    non_link_margin = Counter()
    for block in blocks:
        non_link_margin[
            get_group_key(block)
        ] += block.unlinked - MIN_NON_LINK_RATIO * len(block.text)
    return [block for block in blocks if non_link_margin[get_group_key(block)] >= 0]


def _add_enclosed_links(
    selected: list[Block], content_blocks: list[Block]
) -> list[Block]:
    """Add the linked headings and quotations that stand among the selected paragraphs."""
    selected_set = set(selected)
    parent_paths = {block.path.parent for block in selected}

    def is_article_prose(path: TagPath) -> bool:
        if path.tag == "p" and path.parent.tag == "blockquote":
            path = path.parent
        is_plain_heading_or_quote = (
            path.tag in HEADING_TAGS or path.tag == "blockquote"
        ) and not path.classes
        return is_plain_heading_or_quote and path.parent in parent_paths

    candidates = content_blocks[
        content_blocks.index(selected[0]) : content_blocks.index(selected[-1]) + 1
    ]
    return [
        block
        for block in candidates
        if block in selected_set or is_article_prose(block.path)
    ]


def _find_headline_paths(blocks: list[Block], page: Page) -> set[TagPath]:
    """Return the path of the longest heading matching much of the title, or else all h1 paths."""
    if title_blocks := list(filter(page.is_title, blocks)):
        return {max(title_blocks, key=lambda block: len(block.text)).path}
    return {block.path for block in blocks if block.path.tag == "h1"}


class _PathTree:
    """A page's text blocks and their metrics, indexed by tag path."""

    def __init__(
        self, paths: list[TagPath], blocks: list[Block], headline_paths: set[TagPath]
    ):
        self.paths = paths
        self.blocks_at: dict[TagPath, list[Block]] = {}
        for block in blocks:
            self.blocks_at.setdefault(block.path, []).append(block)
        indexed_blocks = list(enumerate(blocks))
        self.first = get_first_position_by_subtree(indexed_blocks)
        self.last = get_first_position_by_subtree(reversed(indexed_blocks))
        self.count = sum_by_subtree(paths, ((block.path, 1) for block in blocks))
        self.prose = sum_by_subtree(
            paths, ((block.path, block.unlinked) for block in blocks)
        )
        self.sections = Counter()
        for path in paths:
            if path.tag == "section" and not path.position:
                self.sections[path.parent, path.classes] += path.elements
        self.scope = self._scope(headline_paths)
        headline_index = min(
            map(self.first.get, headline_paths & self.scope), default=math.inf
        )
        self.opening = headline_index + MAX_HEADLINE_DISTANCE
        self.containers = self._containers()

    def measures(self, path: TagPath) -> PathMetrics:
        """Return the path's text length and punctuation count, per container and per block."""
        blocks = self.blocks_at[path]
        weight = 1.0 if path in self.scope else DAMPING**2
        text_length = weight * sum(block.unlinked for block in blocks)
        punct_count = weight * (
            1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
        )
        num_containers = self.containers[path].elements
        return (
            text_length / num_containers,
            text_length / len(blocks),
            punct_count / num_containers,
            punct_count / len(blocks),
        )

    def smoothed(self) -> dict[TagPath, PathMetrics]:
        """Return each path's metrics, boosted towards the best path in an enclosing container."""
        raw_metrics = {path: self.measures(path) for path in self.blocks_at}
        scores = {path: _fuse_scores(metrics) for path, metrics in raw_metrics.items()}
        sources = {
            self.containers[path]: (path, 1.0)
            for path in sorted(raw_metrics, key=scores.get)
        }
        for path in self.paths[1:]:
            if path.parent in sources and self.count[path]:
                source, weight = sources[path.parent]
                weight *= 1.0 if self._belongs_with(path, source) else DAMPING
                if (
                    path not in sources
                    or weight * scores[source] > scores[sources[path][0]]
                ):
                    sources[path] = (source, weight)
        smoothed = {}
        for path, metrics in raw_metrics.items():
            source, weight = sources[path]
            weight *= 1.0 if path.tag in PROSE_TAGS or not path.names else DAMPING
            smoothed[path] = tuple(
                max(a, weight * b) for a, b in zip(metrics, raw_metrics[source])
            )
        return smoothed

    def _belongs_with(self, path: TagPath, source: TagPath) -> bool:
        """Return whether metrics propagate from ``source`` to ``path`` without damping.

        Prose always qualifies, and repeated sections qualify if in scope. Other layout elements
        must overlap the source's block range or be part of the same article element.
        """
        if path.tag in PROSE_TAGS or path.tag in GROUPING_TAGS:
            return True
        if self._is_chapter(path) and self._is_chapter(source.parent or source):
            return path in self.scope
        in_article = self.containers[source].tag == "article" and path.tag != "article"
        overlaps = (
            self.first[path] <= self.last[source]
            and self.first[source] <= self.last[path]
        )
        return in_article or overlaps

    def _is_chapter(self, path: TagPath) -> bool:
        return path.tag == "section" and self.sections[path.parent, path.classes] > 1

    def _is_mere_wrapper(self, path: TagPath) -> bool:
        """Return whether an element only groups prose or wraps a single block.

        Repeated elements are treated as article paragraphs if they start just after the headline,
        and as separate items, such as comments, if they start later.
        """
        if path.tag in GROUPING_TAGS - {"li", "tr"} or self._is_chapter(path):
            return True
        if path.tag in LANDMARK_TAGS or self.count[path] > path.elements:
            return False
        return (
            self.first.get(path, 0) < self.opening
            if path.elements > 1
            else not path.names
        )

    def _containers(self) -> dict[TagPath, TagPath]:
        """Map each path to the enclosing element that is likely to hold related text."""
        enclosing = {self.paths[0]: self.paths[0]}
        for path in self.paths[1:]:
            parent_container = enclosing[path.parent]
            in_article = parent_container.tag == "article" and path.tag != "article"
            enclosing[path] = (
                parent_container if in_article or self._is_mere_wrapper(path) else path
            )
        return {
            path: enclosing[
                path if len(blocks) > path.elements else path.parent or path
            ]
            for path, blocks in self.blocks_at.items()
        }

    def _scope(self, headline_paths: set[TagPath]) -> set[TagPath]:
        """Return the paths in the main content region, located by headline or landmark tags."""
        root = self.paths[0]
        region_by_path = {root: root}
        for path in self.paths[1:]:
            has_enough_content = (
                self.count[path] > 2 or self.prose[path] >= self.prose[root] / 3
            )
            is_region = self.count[path] > 1 and (
                has_enough_content or path.tag in LANDMARK_TAGS
            )
            parent_region = region_by_path[path.parent]
            region_by_path[path] = (
                path if is_region and parent_region.tag != "article" else parent_region
            )
        regions = [
            region_by_path[path.parent]
            for path in self.blocks_at
            if path in headline_paths
        ]
        # An article element containing the headline takes precedence regardless of text length.
        article_regions = [region for region in regions if region.tag == "article"]
        regions = [region for region in regions if region is not root] or [
            path
            for path in self.paths
            if path.tag in LANDMARK_TAGS and path.elements == 1
        ]
        regions = article_regions or [
            region for region in regions if self.prose[region] >= self.prose[root] / 8
        ]
        scope = {max(regions, key=self.prose.get, default=root)}
        for path in self.paths:
            if path.parent in scope:
                scope.add(path)
        return scope
