"""Parse possibly malformed HTML into text blocks annotated with their tag paths."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Standard HTML elements, grouped by their effect on text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr", "caption"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Without a class or id, these layout elements can only be distinguished by position.
LAYOUT_TAGS = frozenset("article div section td tr".split())
LANDMARK_TAGS = frozenset(("article", "main"))
# Class and id keywords that identify ads, which can appear inline within a sentence.
ADVERT_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot adunit advert adverts advertisement advertising
    sponsored""".split()
)
# Class, id and role keywords that identify boilerplate.
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs byline comment commentlist comments complementary
    consent contentinfo cookie cookies copyright cta dialog disclaimer discussion disqus feedback
    foot footer gdpr header login masthead menu meta modal nav navbar navigation newsletter notice
    overlay pager pagination popup promo promotion rail recommended related replies reply respond
    responses share sharing side sidebar signup social sponsor subscribe tags toolbar topbar
    widget""".split()
)

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z)) | [!?][^>]*>?
           | (/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element itself.
_MODIFIERS = re.compile(r"(?<![a-z])(?:has|with|no|and|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Cap at eight digits: that already exceeds any code point, and int() rejects very long inputs.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root, with the attributes of its last element.

    ``names`` holds the classes, id and role. ``position`` is the 1-based index among unnamed
    siblings, or 0 if the path represents all matching elements, which ``elements`` counts.
    """

    parent: "TagPath | None"
    tag: str
    names: str = ""
    classes: str = ""
    position: int = 0
    elements: int = 0


@dataclass(eq=False)
class Block:
    """A run of inline text with its count of non-link characters."""

    path: TagPath
    text: str
    unlinked: int


@dataclass
class Page:
    """A parsed page: blocks in document order, tag paths (parents first) and the first title."""

    blocks: list[Block] = field(default_factory=list)
    paths: list[TagPath] = field(default_factory=list)
    title: str = ""

    def is_title(self, block: Block) -> bool:
        """Return whether a block is a heading that makes up at least a third of the page title."""
        matches_title = (
            3 * len(block.text) >= len(self.title) and block.text in self.title
        )
        return matches_title and block.path.tag in HEADING_TAGS


def tokenize_names(names: str) -> set[str]:
    """Split an element's classes, id and role into lowercase words, ignoring modifier classes."""
    return {word.lower() for word in _NAME_WORDS.findall(_MODIFIERS.sub("", names))}


def sum_by_subtree(
    paths: list[TagPath], values: Iterable[tuple[TagPath, int]]
) -> Counter:
    """Sum the values for each path and its descendants."""
    totals = Counter()
    for path, value in values:
        totals[path] += value
    for path in paths[:0:-1]:
        totals[path.parent] += totals[path]
    return totals


def get_first_position_by_subtree(
    indexed_blocks: Iterable[tuple[int, Block]],
) -> dict[TagPath, int]:
    """Map each path to the position of the first given block in its subtree."""
    first_positions = {}
    for position, block in indexed_blocks:
        path = block.path
        while path is not None and path not in first_positions:
            first_positions[path], path = position, path.parent
    return first_positions


def parse_page(html: str) -> Page:
    """Extract a page's visible text, decoding entities and collapsing whitespace.

    Runs in linear time and memory, with no limit on nesting depth.
    """
    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        closing, tag, raw_attrs = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.end(tag)
        elif (
            tag not in BLOCK_TAGS
            and tag not in VOID_TAGS
            and tag != "a"
            and raw_attrs.endswith("/")
        ):
            continue
        elif tag in RAW_TEXT_TAGS:
            end = _RAW_END[tag].search(html, position)
            if end and tag == "title" and not parser.page.title:
                parser.page.title = " ".join(
                    _decode_entities(html[position : end.start()]).split()
                )
            position = end.end() if end else len(html)
        else:
            parser.start(tag, raw_attrs)
    parser.text(html[position:])
    parser.end_block()
    return parser.page


@dataclass
class _OpenElement:
    """A parser stack entry: the paths for an element's text and children, and its block's depth."""

    tag: str
    path: TagPath
    branch: TagPath
    block_depth: int
    hidden: bool


class _PageParser:
    def __init__(self):
        root = TagPath(None, "body", elements=1)
        self.page = Page(paths=[root])
        self._known: dict[tuple, TagPath] = {}
        self._stack = [_OpenElement("body", root, root, 0, False)]
        self._depths = defaultdict(list)
        self._parts = []
        self._linked = 0
        self._after_break = False

    def text(self, raw: str) -> None:
        if not self._stack[-1].hidden:
            text = _decode_entities(raw)
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._depths["a"]:
                self._linked += len(" ".join(text.split()))

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self._line_break(tag)
            return
        attrs = {
            name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag == "a":
            self.end("a")
            if not self._leads_away(attrs.get("href")):
                return
        while tag in BLOCK_TAGS and self._ended_by(tag):
            self._close(self._stack[-1].block_depth)
        parent = self._stack[-1]
        hidden = parent.hidden or tag in SKIPPED_TAGS or _is_hidden(attrs)
        if tag not in BLOCK_TAGS:
            hidden = hidden or _is_inline_boilerplate(tag, attrs)
            element = _OpenElement(
                tag, parent.path, parent.branch, parent.block_depth, hidden
            )
        else:
            self.end_block()
            path = branch = self._path(parent.branch, tag, attrs)
            if tag in LAYOUT_TAGS and not path.names:
                branch = self._path(parent.branch, tag, attrs, path.elements)
            element = _OpenElement(tag, path, branch, len(self._stack), hidden)
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)

    def end(self, tag: str) -> None:
        depths = self._depths[tag]
        if not depths:
            return
        if (
            tag in BLOCK_TAGS
            or depths[-1] > self._stack[-1].block_depth
            or self._stack[-1].hidden
        ):
            self._close(depths[-1])
        else:
            # Close the inline element without closing any blocks opened inside it.
            self._stack[depths.pop()].tag = ""

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            non_link_chars = max(len(text) - self._linked, 0)
            self.page.blocks.append(Block(self._stack[-1].path, text, non_link_chars))
        self._parts, self._linked, self._after_break = [], 0, False

    def _line_break(self, tag: str) -> None:
        """Treat one ``<br>`` as whitespace; end the block on two in a row or on ``<hr>``."""
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def _leads_away(self, href: str | None) -> bool:
        """Return whether an anchor's text counts as link text.

        Links in an ``<h1>`` and fragment links in other headings are treated as self-links.
        """
        block_tag = self._stack[-1].path.tag
        if href is None or block_tag == "h1":
            return False
        return block_tag not in HEADING_TAGS or not href.startswith("#")

    def _ended_by(self, tag: str) -> bool:
        block_tag = self._stack[self._stack[-1].block_depth].tag
        return block_tag == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ())

    def _close(self, depth: int) -> None:
        if depth <= self._stack[-1].block_depth:
            self.end_block()
        while len(self._stack) > depth:
            if tag := self._stack.pop().tag:
                self._depths[tag].pop()

    def _path(
        self, parent: TagPath, tag: str, attrs: dict, position: int = 0
    ) -> TagPath:
        names = _get_element_names(attrs)
        key = (parent, tag, names, position)
        if key not in self._known:
            self._known[key] = TagPath(
                parent, tag, names, attrs.get("class", ""), position
            )
            self.page.paths.append(self._known[key])
        self._known[key].elements += 1
        return self._known[key]


def _decode_entities(raw: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw


def _get_element_names(attrs: dict[str, str]) -> str:
    """Join the class, id and role attributes, plus ``aria-label`` if it is a single word."""
    names = [attrs[name] for name in ("class", "id", "role") if name in attrs]
    label = attrs.get("aria-label", "")
    return " ".join([*names, label] if label.isalpha() else names)


def _is_inline_boilerplate(tag: str, attrs: dict[str, str]) -> bool:
    """Return whether an element has an ad keyword or a custom tag such as ``cookie-notice``."""
    if "-" in tag and tag.rpartition("-")[2] in BOILERPLATE_WORDS:
        return True
    return not ADVERT_WORDS.isdisjoint(tokenize_names(_get_element_names(attrs)))


def _is_hidden(attrs: dict[str, str]) -> bool:
    hidden_by_style = bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    return hidden_by_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
