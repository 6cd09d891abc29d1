"""Parse HTML into lines of text with tag counts, using the standard library's event-based parser."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Block-level tags: running text, containers of running text, and boilerplate.
FLOW_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article body center details div fieldset html main section td".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = FLOW_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
# Elements whose content is not rendered as page text, and void elements, which have no content.
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open blocks it implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Tokens in a class, id or role that mark an element as boilerplate.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer foot footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup recommended related replies "
    "reply search share sharing sidebar signup social subscribe toolbar topbar widget".split()
)
# Modifier classes such as "has-sidebar" describe a block's state or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]|[-_](?:open|closed|enabled|disabled)$"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_CONSECUTIVE_LINK_THRESHOLD = 3


@dataclass(eq=False)
class Block:
    """A block element spanning the lines from `first` (inclusive) to `end` (exclusive).

    To avoid tree traversals, each block caches the nearest `article`, the nearest `container` of
    running text, and whether it is within `declared` content. All three consider the block itself
    as well as its ancestors. `furniture` holds the block's boilerplate labels.
    """

    tag: str
    classes: str
    parent: "Block | None"
    furniture: frozenset[str]
    first: int
    end: int = 0

    def __post_init__(self):
        parent = self.parent
        self.article = self if self.tag == "article" else parent and parent.article
        self.container = parent.container if self.tag in FLOW_TAGS else self
        self.declared = self.tag in ("article", "main") or bool(
            parent and parent.declared
        )


@dataclass
class Line:
    """The text between two block boundaries, with its tag count and link statistics."""

    text: str
    tags: int
    link_chars: int
    is_link_row: bool
    block: Block


def tokenize_names(names: str) -> frozenset[str]:
    """Split class names or ids into lowercase tokens, regardless of naming convention."""
    return frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(names)))


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's lines and blocks in document order. Malformed HTML is parsed best-effort."""
    parser = _LineParser()
    parser.feed(_OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.close_down_to(0)
    return parser.lines, parser.blocks


class _AttributeHints(NamedTuple):
    """Classification hints derived from an element's attributes."""

    classes: str = ""
    furniture: frozenset[str] = frozenset()
    hidden: bool = False
    main: bool = False
    linked: bool = False


_NO_HINTS = _AttributeHints()


@dataclass
class _OpenElement:
    """An entry on the open element stack. `aside` is set within inline boilerplate elements."""

    tag: str
    block: Block
    is_block: bool = True
    muted: bool = False
    linked: bool = False
    aside: bool = False


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines = []
        self.blocks = [Block("html", "", None, frozenset(), 0)]
        self._open = [_OpenElement("", self.blocks[0])]
        self._depths = defaultdict(list, {"": [0]})
        self._tags = 0
        self._start_line()

    def handle_starttag(self, tag, attrs):
        tag_labels = _get_boilerplate_labels(tag)
        is_block = tag in _BLOCK_TAGS or bool(tag_labels)
        if is_block or tag in ("br", "hr"):
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        while is_block and self._open[-1].block.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close_down_to(self._depths[self._open[-1].block.tag][-1])

        parent = self._open[-1]
        hints = _parse_attribute_hints(tag, attrs) if attrs else _NO_HINTS
        block = parent.block
        is_ignored = parent.muted or hints.hidden or tag in _IGNORED_TAGS
        if is_block:
            block_tag = "main" if hints.main and tag != "article" else tag
            block = Block(
                block_tag,
                hints.classes,
                block,
                hints.furniture | tag_labels,
                len(self.lines),
            )
            self.blocks.append(block)
        is_inline_boilerplate = not is_block and (parent.aside or bool(hints.furniture))
        self._links += hints.linked
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                block,
                is_block,
                is_ignored,
                parent.linked or hints.linked,
                is_inline_boilerplate,
            )
        )

    def handle_endtag(self, tag):
        self._tags += 1
        if depths := self._depths[tag]:
            element = self._open[depths[-1]]
            if (
                element.is_block
                or tag in _IGNORED_TAGS
                or element.block is self._open[-1].block
            ):
                self.close_down_to(depths[-1])
        elif tag == "p":
            self._end_line()

    def handle_data(self, data):
        element = self._open[-1]
        if element.muted:
            return
        self._pieces.append(data)
        if stripped := data.strip():
            self._link_chars += element.linked * len(stripped)
            self._all_aside &= element.aside
            self._all_linked &= element.linked or not any(map(str.isalnum, stripped))

    def parse_marked_section(self, i, report=1):
        """Skip `<![...>` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def close_down_to(self, depth: int) -> None:
        """Close the element opened at `depth` and all of its open descendants."""
        while len(self._open) > depth:
            element = self._open[-1]
            if element.is_block:
                self._end_line()
                element.block.end = len(self.lines)
            self._depths[self._open.pop().tag].pop()

    def _start_line(self) -> None:
        self._pieces, self._links, self._link_chars = [], 0, 0
        self._all_aside = self._all_linked = True

    def _end_line(self) -> None:
        """Flush the current line. Inline boilerplate is dropped only if alone and outside running text."""
        text = " ".join("".join(self._pieces).split())
        block = self._open[-1].block
        if text and (block.tag in FLOW_TAGS or not self._all_aside):
            link_chars = min(self._link_chars, len(text))
            is_link_row = (
                self._all_linked and self._links >= _CONSECUTIVE_LINK_THRESHOLD
            )
            self.lines.append(Line(text, self._tags, link_chars, is_link_row, block))
            self._tags = 0
        self._start_line()


def _get_boilerplate_labels(tag: str) -> frozenset[str]:
    """Return the boilerplate labels for a standard tag or a custom element like `cookie-banner`."""
    if "-" in tag:
        return tokenize_names(tag) & _BOILERPLATE_WORDS
    return frozenset([tag] if tag in _BOILERPLATE_TAGS else [])


def _parse_attribute_hints(
    tag: str, attrs: list[tuple[str, str | None]]
) -> _AttributeHints:
    if tag in ("html", "body", "main"):
        return _NO_HINTS
    attributes = defaultdict(str, {name: value or "" for name, value in attrs})
    labels = frozenset()
    # Ignore heading ids: they are anchors derived from the heading text, such as "related-work".
    element_id = "" if tag in HEADING_TAGS else attributes["id"]
    if names := f"{attributes['class']} {element_id} {attributes['role']}".split():
        semantic_names = " ".join(
            name for name in names if not _MODIFIER_CLASS_PATTERN.search(name)
        )
        labels = tokenize_names(semantic_names) & _BOILERPLATE_WORDS
    if attributes["aria-hidden"] == "true":
        labels |= {"decoration"}
    is_inline_advert = tag not in _BLOCK_TAGS and labels & _ADVERT_WORDS
    is_hidden = bool(
        "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        or is_inline_advert
    )
    is_main = attributes["role"] == "main" or attributes["itemprop"] == "articleBody"
    return _AttributeHints(
        attributes["class"], labels, is_hidden, is_main, "href" in attributes
    )
