"""Lenient single-pass HTML parser that builds a tree of block elements and text blocks.

Inline elements are flattened into the surrounding text, unless they sit between blocks and their
names indicate a page region. Non-visible content is skipped. Missing end tags are inferred and
unmatched ones are ignored. Parsing is linear in page size, even for deeply nested or malformed HTML.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from html import unescape

from priceloupe.llm.main_text.names import PERIPHERAL_HINTS, element_names, hint_of

TEXT_TAG = "#text"

# Groups of elements from the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
CONTROL_TAGS = frozenset("button input select textarea".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())

# A start tag closes an open element of the first group, unless one of the second lies in between.
_CELL_END_RULE = (("td", "th"), ("table",))
_DEFINITION_END_RULE = (("dd", "dt"), ("dl",))
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    "td": _CELL_END_RULE,
    "th": _CELL_END_RULE,
    "dd": _DEFINITION_END_RULE,
    "dt": _DEFINITION_END_RULE,
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Node:
    """An element or a text block. Counts are aggregated over its subtree."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    controls: int = 0
    headlines: int = 0
    linked_headings: int = 0
    hint: str = ""


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with the body first and parents before children."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        is_end_tag, tag, attributes = markup.groups()
        position = markup.end()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            tag = tag.lower()
            builder.start(tag, attributes)
            if tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _END_TAG_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._nodes = [Node("body", parent=-1, depth=0)]
        # Open elements as (tag, index of the node receiving its text, or None in skipped content).
        self._stack: list[tuple[str, int | None]] = [("", 0)]
        self._open_at: dict[str, list[int]] = defaultdict(lambda: [0])
        self._pieces: list[str] = []
        self._link_chars = 0
        self._hint_of = cache(hint_of)

    def add_text(self, text: str) -> None:
        if self._stack[-1][1] is not None and (self._pieces or text.strip()):
            self._pieces.append(
                unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
            )
            if self._open_at["a"][-1]:
                self._link_chars += len(self._pieces[-1].strip())

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS or tag == "hr":
            self._end_implied(tag)
        node_index = self._stack[-1][1]
        if node_index is not None and tag in CONTROL_TAGS:
            self._nodes[node_index].controls += 1
        if tag == "br":
            self.add_text(" ")
        is_empty = (
            tag in VOID_TAGS or attribute_text.endswith("/") and tag in IGNORED_TAGS
        )
        if is_empty or tag in RAW_TEXT_TAGS or tag in ("html", "head", "body"):
            return

        matches = _ATTRIBUTE_PATTERN.findall(attribute_text)
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if tag in IGNORED_TAGS or is_hidden:
            node_index = None
        elif tag == "a" and self._is_mere_anchor(attributes.get("href"), node_index):
            return
        elif node_index is not None and (
            tag in BLOCK_TAGS or self._is_between_blocks(node_index)
        ):
            node_index = self._node_for(tag, attributes, node_index)
        self._open_at[tag].append(len(self._stack))
        self._stack.append((tag, node_index))

    def end(self, tag: str) -> None:
        level = self._open_at[tag][-1]
        # An inline end tag does not close block elements that were opened inside it.
        has_no_open_block = self._stack[level][1] == self._stack[-1][1]
        if level and (
            tag in BLOCK_TAGS
            or tag == "a"
            or has_no_open_block
            or self._has_node(level)
        ):
            self._close_from(level)

    def finish(self) -> list[Node]:
        self._end_block()
        for node in reversed(self._nodes[1:]):
            parent = self._nodes[node.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.controls += node.controls
            parent.headlines += node.headlines + (node.tag == "h1")
            is_linked_heading = (
                node.tag in HEADING_TAGS and 2 * node.link_chars > node.chars
            )
            parent.linked_headings += node.linked_headings + is_linked_heading
        return self._nodes

    def _is_mere_anchor(self, href: str | None, node_index: int | None) -> bool:
        """Return whether an ``a`` element has no ``href`` or is a fragment link in a heading."""
        is_in_heading = (
            node_index is not None and self._nodes[node_index].tag in HEADING_TAGS
        )
        return href is None or is_in_heading and href.startswith("#") and href != "#"

    def _is_between_blocks(self, node_index: int) -> bool:
        is_code = self._open_at["pre"][-1] or self._open_at["code"][-1]
        return (
            not self._pieces
            and not is_code
            and self._nodes[node_index].tag in CONTAINER_TAGS
        )

    def _node_for(self, tag: str, attributes: dict[str, str], parent: int) -> int:
        """Add a node for a block or block-like element and return its index, else ``parent``."""
        names = element_names(tag, attributes) if attributes or "-" in tag else ""
        hint = self._hint_of(names)
        if (
            tag not in BLOCK_TAGS
            and hint not in PERIPHERAL_HINTS
            and not (hint and "-" in tag)
        ):
            return parent
        depth = self._nodes[parent].depth + 1
        self._nodes.append(
            Node(tag if tag in BLOCK_TAGS else "div", parent, depth, names, hint=hint)
        )
        return len(self._nodes) - 1

    def _has_node(self, level: int) -> bool:
        return self._stack[level][1] not in (None, self._stack[level - 1][1])

    def _end_implied(self, tag: str) -> None:
        self.end("p")
        if tag in _IMPLIED_END_TAGS:
            level, scope_level = (
                max(self._open_at[name][-1] for name in group)
                for group in _IMPLIED_END_TAGS[tag]
            )
            if level > scope_level:
                self._close_from(level)
        self._end_block()

    def _close_from(self, level: int) -> None:
        while len(self._stack) > level:
            if self._has_node(-1):
                self._end_block()
            self._open_at[self._stack.pop()[0]].pop()

    def _end_block(self) -> None:
        parent = self._stack[-1][1]
        if not self._pieces or parent is None:
            return
        if text := " ".join("".join(self._pieces).split()):
            depth = self._nodes[parent].depth + 1
            link_chars = min(self._link_chars, len(text))
            self._nodes.append(
                Node(TEXT_TAG, parent, depth, "", text, len(text), link_chars)
            )
        self._pieces, self._link_chars = [], 0
