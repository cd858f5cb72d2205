"""Train the content model on labelled pages and apply it to a DataFrame of pages."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloupe.llm.main_text import tree_model
from priceloupe.llm.main_text.dom import TEXT_TAG, Node, parse_page
from priceloupe.llm.main_text.features import extract_node_features
from priceloupe.llm.main_text.tree_model import BOILERPLATE, CONTENT, WRAPPER, Forest
from priceloupe.llm.support.batches import chunk_udf
from priceloupe.llm.support.fitting import IndicatorMatrix
from priceloupe.llm.support.steps import bounded_sample, encode_utf8, with_struct_fields


@dataclass(frozen=True)
class ContentModel:
    """An index of the (slot, value) features seen in training, with one weight row per feature."""

    feature_numbers: Mapping[tuple, int]
    weights: np.ndarray


def train_content_model(
    labelled_pages: DataFrame, max_pages: int = 2_000, l2_penalty: float = 0.3
) -> ContentModel:
    """Train on at most ``max_pages`` rows of ``html`` and ``main_text`` (one block per line).

    Rows with a null in either column are ignored. A model trained on no pages extracts no content.
    """
    sample = bounded_sample(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    ).collect()
    pages = [parse_page(html) for html, _ in sample]
    vectors = dict.fromkeys(
        vector for nodes in pages for vector in extract_node_features(nodes)
    )
    features = dict.fromkeys(
        feature for vector in vectors for feature in enumerate(vector)
    )
    feature_indices = {feature: index for index, feature in enumerate(features)}
    states = [
        state
        for nodes, row in zip(pages, sample)
        for state in _label_nodes(nodes, row.main_text)
    ]
    return ContentModel(
        feature_indices,
        tree_model.fit(
            _build_forest(pages, feature_indices), np.array(states), l2_penalty
        ),
    )


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    min_marginal: float = 0.5,
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, plus ``n_blocks``, ``n_blocks_kept`` and ``confidence``.

    A block is kept if its marginal probability of being content is at least ``min_marginal``.
    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with line feeds in document order. ``confidence`` is the mean marginal of the kept blocks.

    Existing columns of those names are overwritten; all others are preserved. A page that is null,
    empty or has no content gets empty text and null confidence. Each page is processed whole and
    independently, with no shuffle, so duplicate rows and empty input need no special handling.
    """

    def extract_batch(raw_pages: list[bytes]) -> list[tuple]:
        trees = [
            parse_page(raw_page.decode("utf-8-sig", "replace"))
            for raw_page in raw_pages
        ]
        beliefs = tree_model.infer(
            _build_forest(trees, model.feature_numbers), model.weights
        )
        marginals = iter(beliefs.nodes[:, CONTENT].tolist())
        results = []
        for nodes in trees:
            blocks = [
                (node.text, p)
                for node, p in zip(nodes, marginals)
                if node.tag == TEXT_TAG
            ]
            content_blocks = [(text, p) for text, p in blocks if p >= min_marginal]
            confidence = (
                sum(p for _, p in content_blocks) / len(content_blocks)
                if content_blocks
                else None
            )
            main_text = "\n".join(text for text, _ in content_blocks)
            results.append((main_text, len(blocks), len(content_blocks), confidence))
        return results

    extract_udf = chunk_udf(
        extract_batch, "text string, n_blocks int, n_blocks_kept int, confidence double"
    )
    return with_struct_fields(pages, extract_udf(encode_utf8(F.col(html_column))))


def _build_forest(
    pages: Sequence[list[Node]], feature_indices: Mapping[tuple, int]
) -> Forest:
    parents = []
    depths = []
    text_shares = []
    row_indices = []
    row_by_vector: dict[tuple, int] = {}
    for nodes in pages:
        offset, total_chars = len(parents), max(nodes[0].chars, 1)
        parents += [-1, *(offset + node.parent for node in nodes[1:])]
        depths += [node.depth for node in nodes]
        text_shares += [node.chars / total_chars for node in nodes]
        row_indices += [
            row_by_vector.setdefault(vector, len(row_by_vector))
            for vector in extract_node_features(nodes)
        ]
    active_features = [
        [
            feature_indices[feature]
            for feature in enumerate(vector)
            if feature in feature_indices
        ]
        for vector in row_by_vector
    ]
    arrays = (
        np.array(parents, int),
        np.array(depths, int),
        np.array(text_shares),
        np.array(row_indices, int),
    )
    return Forest(*arrays, IndicatorMatrix(active_features, len(feature_indices)))


def _label_nodes(nodes: list[Node], main_text: str) -> list[int]:
    """Derive each node's training label from the page's main text.

    Nodes containing main text are ``CONTENT``, except ancestors of the smallest element containing
    all of it, which are ``WRAPPER``. All other nodes are ``BOILERPLATE``.
    """
    unmatched_lines = Counter(" ".join(line.split()) for line in main_text.split("\n"))
    match_counts = [0] * len(nodes)
    for index, node in enumerate(nodes):
        if node.tag == TEXT_TAG and unmatched_lines[node.text] > 0:
            unmatched_lines[node.text] -= 1
            match_counts[index] = 1
    for index in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[index].parent] += match_counts[index]

    states = [CONTENT if count else BOILERPLATE for count in match_counts]
    for index, node in enumerate(nodes[1:], 1):
        if node.tag != TEXT_TAG and match_counts[index] == match_counts[0] > 0:
            states[node.parent] = WRAPPER
    return states
