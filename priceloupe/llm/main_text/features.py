"""Language-independent node features, based on markup and text length rather than words."""

from priceloupe.llm.main_text.dom import CONTAINER_TAGS, TEXT_TAG, Node
from priceloupe.llm.main_text.names import PERIPHERAL_HINTS

FEATURE_SLOTS = (
    "tag",
    "tag_in_parent",
    "hint",
    "region",
    "links",
    "length",
    "share",
    "controls",
    "headline",
    "teasers",
    "place",
    "tag_and_place",
    "place_and_centre",
    "place_and_region",
)

_MAIN_CONTENT_TAGS = frozenset({"article", "main"})
_PERIPHERAL_TAGS = frozenset({"aside", "dialog", "footer", "header", "nav"})
_TITLE_REGIONS = frozenset({"", "content", "opening", "widget"})
_MIN_SERIES_LENGTH = 3
_MAX_TEASER_CHARS = 500


def extract_node_features(nodes: list[Node]) -> list[tuple]:
    """Return one tuple per node, with a categorical value for each of ``FEATURE_SLOTS``."""
    hints = [_effective_hint(node) for node in nodes]
    densest_index = _find_densest_container(nodes, hints)
    regions = _assign_regions(nodes, hints)
    positions = _relative_positions(
        nodes, _find_content_root(nodes, densest_index), regions
    )
    total_non_link_chars = max(nodes[0].chars - nodes[0].link_chars, 1)
    return [
        (
            node.tag,
            (node.tag, nodes[node.parent].tag if node.depth else ""),
            hint,
            (node.tag == TEXT_TAG, region),
            (node.tag == TEXT_TAG, -(-4 * node.link_chars // max(node.chars, 1))),
            min(node.chars.bit_length() // 2, 5),
            min(
                16 * (node.chars - node.link_chars) // total_non_link_chars, 15
            ).bit_length(),
            (node.controls > 0, position),
            (node.headlines > 0, position),
            (min(node.linked_headings, 2), position),
            position,
            (node.tag, position),
            (position, regions[densest_index]),
            (position, region),
        )
        for node, hint, region, position in zip(nodes, hints, regions, positions)
    ]


def _effective_hint(node: Node) -> str:
    """Return the node's hint, ignoring menu and sidebar hints if it contains an article.

    On an element with a headline and body text, a name like ``sidebar-left`` only describes layout.
    """
    contains_article = (
        node.headlines and node.chars - node.link_chars > _MAX_TEASER_CHARS
    )
    return "" if contains_article and node.hint in ("menu", "sidebar") else node.hint


def _assign_regions(nodes: list[Node], hints: list[str]) -> list[str]:
    """Assign each node the region of the nearest enclosing element that indicates one.

    Descendants of a comments region always inherit it. A header inside content is treated as the
    article header rather than the site header.
    """
    regions = [""]
    for node, hint in zip(nodes[1:], hints[1:]):
        parent_region = regions[node.parent]
        region = node.tag if node.tag in _PERIPHERAL_TAGS else hint
        region = region or ("card" if _is_teaser(node) else "")
        region = region or (
            "content" if node.tag in _MAIN_CONTENT_TAGS else parent_region
        )
        if parent_region == "comments" or parent_region and region == "widget":
            region = parent_region
        regions.append(
            "opening" if (parent_region, region) == ("content", "header") else region
        )
    return regions


def _find_densest_container(nodes: list[Node], hints: list[str]) -> int:
    """Return the index of the container with the highest weighted count of non-link characters.

    Text counts only towards its nearest container, and peripheral regions are down-weighted.
    """
    containers = [0]
    weights = [1.0]
    scores = [0.0] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        is_peripheral = node.tag in _PERIPHERAL_TAGS or hints[index] in PERIPHERAL_HINTS
        is_main_content = node.tag in _MAIN_CONTENT_TAGS or hints[index] == "content"
        factor = (
            1e-4 if is_peripheral or _is_teaser(node) else 30 if is_main_content else 1
        )
        weights.append(min(weights[node.parent] * factor, 1e3))
        containers.append(
            index if node.tag in CONTAINER_TAGS else containers[node.parent]
        )
        if node.tag == TEXT_TAG:
            scores[containers[index]] += weights[index] * (node.chars - node.link_chars)
    return scores.index(max(scores))


def _find_content_root(nodes: list[Node], densest_index: int) -> int:
    """Return the index of the content root, starting from the densest container.

    Prefer the enclosing ``article``, then the parent of a series of similar siblings, then the
    container itself, including any wrappers that add no text.
    """
    path = _ancestor_path(nodes, densest_index)
    if article_index := next(
        (index for index in path if nodes[index].tag == "article"), 0
    ):
        return article_index
    outermost = min(
        (i for i in path[:-1] if nodes[i].chars == nodes[densest_index].chars),
        default=0,
    )
    sibling_count = sum(_is_similar_sibling(node, nodes[outermost]) for node in nodes)
    return nodes[outermost].parent if sibling_count >= _MIN_SERIES_LENGTH else outermost


def _relative_positions(
    nodes: list[Node], content_root: int, regions: list[str]
) -> list[str]:
    """Classify each node's position relative to the content root."""
    content_path = set(_ancestor_path(nodes, content_root))
    title_index = _find_title(nodes, content_root, regions)
    title_path = set(_ancestor_path(nodes, title_index)) if title_index else set()
    # Lowest common ancestor of the content root and its title.
    common_ancestor = max(content_path & title_path, default=content_root)

    positions: list[str] = []
    for index, node in enumerate(nodes):
        if index in content_path:
            positions.append(
                "centre"
                if index == content_root
                else "above" if index < common_ancestor else "joint"
            )
        elif positions[node.parent] in ("centre", "inside"):
            positions.append("inside")
        elif index in title_path or node.parent == title_index > 0:
            positions.append("title")
        elif _is_similar_sibling(node, nodes[content_root]):
            positions.append("twin")
        elif node.parent == nodes[content_root].parent:
            positions.append("before" if index < content_root else "after")
        else:
            positions.append(
                "apart"
                if positions[node.parent] in ("above", "joint", "apart")
                else "near"
            )
    return positions


def _find_title(nodes: list[Node], content_root: int, regions: list[str]) -> int:
    """Return the index of the last ``h1`` before the content root, ignoring site-level headings.

    Returns 0 if there is none, or if the content root contains its own ``h1``.
    """
    preceding = range(0 if nodes[content_root].headlines else content_root)
    h1_indices = (index for index in preceding if nodes[index].tag == "h1")
    return max(
        (index for index in h1_indices if regions[index] in _TITLE_REGIONS), default=0
    )


def _is_teaser(node: Node) -> bool:
    """Return whether the node is a short snippet with one heading that links to another page."""
    return (
        node.linked_headings == 1
        and not node.headlines
        and node.chars <= _MAX_TEASER_CHARS
    )


def _is_similar_sibling(a: Node, b: Node) -> bool:
    """Return whether ``a`` is a sibling of ``b`` with the same markup and mostly non-link text."""
    return (a.parent, a.tag, a.names) == (
        b.parent,
        b.tag,
        b.names,
    ) and a.chars > 2 * a.link_chars


def _ancestor_path(nodes: list[Node], index: int) -> list[int]:
    path = [index]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path
