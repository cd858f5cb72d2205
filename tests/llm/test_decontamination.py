"""Test greedy string tiling and the overlap join against brute-force implementations."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from priceloupe.llm import queries
from priceloupe.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from priceloupe.llm.tiling import greedy_tiles
from tests.llm.corpora import (
    WORDS,
    create_documents_df,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
)


def naive_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(pattern_start, text_start):
        pairs = enumerate(
            zip([*pattern[pattern_start:], None], [*text[text_start:], ...])
        )
        return next(length for length, (a, b) in pairs if a != b)

    while True:
        matches = [
            (p, t, get_match_length(p, t))
            for p in range(len(pattern))
            for t in range(len(text))
        ]
        pattern_start, text_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        tiles.append((pattern_start, text_start, length))
        pattern[pattern_start : pattern_start + length] = [None] * length
        text[text_start : text_start + length] = [...] * length


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3)),
    st.integers(1, 4),
)
def test_greedy_tiles_matches_naive_implementation(pattern, text, min_match):
    tiles = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == naive_greedy_tiling(pattern, text, min_match)


def test_seed_join_finds_all_matching_pairs(spark, no_broadcast):
    rng = random.Random(5)
    prefix = generate_text(rng, 7)
    items = [
        f"{prefix} {generate_text(rng, rng.randint(2, 16), WORDS[:4])}"
        for _ in range(12)
    ]
    texts = [
        f"{prefix * (n % 2)} {generate_text(rng, 25, WORDS[:4])}" for n in range(30)
    ]
    texts += [apply_random_edits(rng, item, 3) for item in items]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = naive_greedy_tiling(item.split(), text.split(), 3)
            if sum(length for _, _, length in tiles) / len(item.split()) >= 0.6:
                expected[doc_id, item_id] = tiles
    input_dfs = create_documents_df(spark, enumerate(texts)), create_benchmark_df(
        spark, enumerate(items)
    )
    actual = find_benchmark_overlaps(
        *input_dfs, min_match=3, min_coverage=0.6
    ).collect()
    assert {
        (row.doc_id, row.item_id): list(map(tuple, row.tiles)) for row in actual
    } == expected
    assert 0 < len(expected) < len(texts) * len(items)


def test_handles_reordered_passages_and_edge_case_rows(spark):
    rng = random.Random(6)
    sentences = [generate_text(rng, 8) for _ in range(4)]
    item = ". ".join(sentences)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "too short"),
        (None, "春眠不觉晓处处闻啼鸟"),
    ]
    rows = [
        (1, "\n".join(reversed(sentences)).upper()),
        (2, f"{generate_text(rng, 200_000)} “{item}”"),
        (3, f"{sentences[0]} {generate_text(rng, 9)} {sentences[2]}"),
        (3, f"{sentences[0]} {generate_text(rng, 9)} {sentences[2]}"),
        (4, " ".join([sentences[1]] * 50)),
        (5, None),
        (6, ""),
        (7, "too short"),
        (None, "他说：春眠不觉晓，处处闻啼鸟。"),
        (None, "clean"),
    ]
    docs_df = create_documents_df(spark, rows)
    overlaps_df = find_benchmark_overlaps(docs_df, create_benchmark_df(spark, items))
    flags = flag_contaminated(docs_df, overlaps_df).collect()
    assert len(flags) == len(rows)
    assert sorted(
        (row.doc_id or 0, row.item_ids, row.coverage)
        for row in flags
        if row.contaminated
    ) == [
        (0, [], 1.0),
        (1, [1], 1.0),
        (2, [1], 1.0),
        (3, [1], 0.5),
        (3, [1], 0.5),
    ]
    clean_rows = drop_contaminated(docs_df, overlaps_df).collect()
    assert {row.doc_id for row in clean_rows} == {4, 5, 6, 7, None} and len(
        clean_rows
    ) == 5
    assert preserves_conflicting_columns(clean_rows)


def test_empty_tables_have_no_overlaps(spark):
    rows = [(1, "one two three four five")]
    assert find_benchmark_overlaps(
        create_documents_df(spark, rows), create_benchmark_df(spark, [])
    ).isEmpty()
    assert find_benchmark_overlaps(
        create_documents_df(spark, []), create_benchmark_df(spark, rows)
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, larger_dir):
    def read_normalized_texts(table):
        rows = queries.read_table(spark, larger_dir, table).collect()
        return {
            row[0]: " ".join(re.findall(r"\w+", row.text.casefold())) for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    flags = queries.benchmark_contamination(spark, larger_dir).collect()
    assert (
        expected_ids
        and {row.doc_id for row in flags if row.contaminated} == expected_ids
    )
