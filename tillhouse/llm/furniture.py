"""Detect page boilerplate from HTML tags, element names and captions."""

import re
from collections import Counter

from tillhouse.llm.html_blocks import (
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    LANDMARK_TAGS,
    Page,
    TagPath,
    get_first_position_by_subtree,
    tokenize_names,
    sum_by_subtree,
)

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
# Keywords in element names that identify an article container or a site header.
ARTICLE_WORDS = frozenset("article entry post story".split())
MASTHEAD_WORDS = frozenset("banner header masthead topbar".split())
# Below this text length, an element needs the headline or <main> to count as a page wrapper.
MIN_WRAPPER_CHARS = 300

# Matches the full text of captions that introduce comments, ads or related content.
_BOILERPLATE_HEADING = re.compile(
    r"""(?: (?:\d+|no|one|readers?'?|user)\ (?:comments?|responses?|replies) | comments
          | leave\ a\ (?:comment|reply) | advert(?:isement)?s? | sponsored(?:\ content|\ links)?
          | (?:related|more|popular)\ (?:articles|posts|stories) | share\ this(?:\ \w+)?
        ) (?:\ \(\d+\))? :?""",
    re.IGNORECASE | re.VERBOSE,
)


def find_boilerplate_paths(page: Page) -> set[TagPath]:
    """Return the paths in boilerplate subtrees, excluding headings in an article's own header."""
    outline = _PageOutline(page)
    boilerplate = outline.captioned_boxes()
    article_paths = set()
    header_paths = set()
    for path in page.paths[1:]:
        markers = outline.marks(path)
        in_article = path.parent in article_paths or bool(
            tokenize_names(path.names) & ARTICLE_WORDS
        )
        if path.parent in boilerplate:
            boilerplate.add(path)
        elif path.parent in header_paths or (markers == {"header"} and in_article):
            header_paths.add(path)
        elif markers and not outline.wraps_page(path, markers):
            boilerplate.add(path)
        elif path.tag in LANDMARK_TAGS or in_article:
            article_paths.add(path)
    return boilerplate | {path for path in header_paths if path.tag not in HEADING_TAGS}


class _PageOutline:
    """Per-subtree statistics: non-link text length, landmark counts and first block position."""

    def __init__(self, page: Page):
        paths, blocks = page.paths, page.blocks
        self.page, self.root = page, paths[0]
        self.first = get_first_position_by_subtree(enumerate(blocks))
        self.prose = sum_by_subtree(
            paths, ((block.path, block.unlinked) for block in blocks)
        )
        self.titles = sum_by_subtree(
            paths, ((block.path, page.is_title(block)) for block in blocks)
        )
        self.h1s = sum_by_subtree(
            paths, ((path, 1) for path in paths if path.tag == "h1")
        )
        self.mains = sum_by_subtree(
            paths, ((path, 1) for path in paths if path.tag == "main")
        )
        self.sections = Counter(path.parent for path in paths if path.tag == "section")

    def marks(self, path: TagPath) -> set[str]:
        """Return the tag and name keywords that mark a path as boilerplate."""
        words = tokenize_names(path.names)
        if words & BOILERPLATE_WORDS and self._is_named_after_heading(path, words):
            words = tokenize_names(path.classes)
        if (
            path.tag in HEADING_TAGS
            or path.tag == "th"
            or self._is_row_of_column_names(path)
        ):
            words = words - {"header"}
        return (words & BOILERPLATE_WORDS) | ({path.tag} & BOILERPLATE_TAGS)

    def wraps_page(self, path: TagPath, markers: set[str]) -> bool:
        """Return whether a path wraps the whole page despite its boilerplate markers.

        Some sites put everything in a form, or name the outermost element after its sidebar.
        """
        text_ratio = self.prose[path] / max(self.prose[self.root], 1)
        if self.mains[path] or (
            self.titles[path] and text_ratio > 0.5 and not markers & MASTHEAD_WORDS
        ):
            return True
        if self.prose[path] < MIN_WRAPPER_CHARS:
            return False
        return (
            text_ratio > 0.5
            if self.h1s[path]
            else text_ratio > 0.9 and markers <= {"form", "widget"}
        )

    def captioned_boxes(self) -> set[TagPath]:
        """Return the paths whose elements all start with a caption such as "3 comments".

        An article can itself start with an "Advertisement" label, so non-heading captions only
        flag small containers.
        """
        caption_counts, candidates = Counter(), set()
        for position, block in enumerate(self.page.blocks):
            if _BOILERPLATE_HEADING.fullmatch(block.text):
                is_heading = block.path.tag in HEADING_TAGS
                path = (
                    block.path.parent
                    if is_heading or block.path.tag == "p"
                    else block.path
                )
                caption_counts[path] += 1
                if self.first[path] == position and (
                    is_heading or self._is_small(path)
                ):
                    candidates.add(path)
        captioned = {
            path
            for path in candidates - {self.root}
            if caption_counts[path] >= path.elements
        }
        return {
            path
            for path in captioned
            if not (self.titles[path] or self.h1s[path] or self.mains[path])
        }

    def _is_small(self, path: TagPath) -> bool:
        return self.prose[path] < min(
            MIN_WRAPPER_CHARS * path.elements, self.prose[self.root] / 2
        )

    def _is_row_of_column_names(self, path: TagPath) -> bool:
        is_row = path.tag == "tr" and path in self.first
        return is_row and self.page.blocks[self.first[path]].path.tag == "th"

    def _is_named_after_heading(self, path: TagPath, words: set[str]) -> bool:
        """Return whether an id such as "market-share" is just an anchor slug for a heading."""
        is_sibling_section = path.tag == "section" and self.sections[path.parent] > 1
        if path not in self.first or not (
            is_sibling_section or path.tag in HEADING_TAGS
        ):
            return False
        first_block = self.page.blocks[self.first[path]]
        slug = words - tokenize_names(path.classes)
        matches_heading = (
            first_block.path.tag in HEADING_TAGS
            and slug == tokenize_names(first_block.text)
        )
        return matches_heading and (
            path.tag in HEADING_TAGS or not slug <= BOILERPLATE_WORDS
        )
