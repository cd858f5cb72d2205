"""Test the filtered Jaccard self-join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from priceloupe.llm import jaccard, queries
from priceloupe.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    WORDS,
    create_documents_df,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
)


def shingles(text, size):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(rows, shingle_size, threshold_pct):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    member_ids = [[rows[member][0] for member in members] for members in components]
    component_ids = [
        min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
        for doc_ids in member_ids
    ]
    return Counter(
        (row[0], len(shingle_set), component_id)
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    )


@pytest.mark.parametrize(
    "size, percent, counter_bits", [(3, 90, 22), (5, 80, 4), (1, 70, 10)]
)
def test_matches_brute_force_on_clusters_chains_and_small_vocabulary(
    spark, no_broadcast, monkeypatch, size, percent, counter_bits
):
    monkeypatch.setattr(jaccard, "_MEMBERS_PER_SLICE", 3)
    rng = random.Random(size)
    base_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 120)]
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 7)) for _ in range(110)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    for num_words in (10, 30, 60, 200):
        original = generate_text(rng, num_words)
        texts += [
            apply_random_edits(rng, original, num_edits) for num_edits in range(6)
        ]
    texts += [
        generate_text(rng, rng.randint(1, 9), WORDS[:9]) for _ in range(100)
    ] + edit_chain
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    config = SimilarityConfig(size, percent / 100, counter_bits=counter_bits)
    groups_df = find_near_duplicate_groups(create_documents_df(spark, rows), config)
    assert Counter(map(tuple, groups_df.collect())) == brute_force(rows, size, percent)


def make_edge_case_rows():
    long_text = generate_text(random.Random(0), 60_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE\x0b",
        "É",
        "é",
        "a b",
        "a b",
        long_text,
        f"{long_text} more",
    ]
    at_threshold = [" ".join(WORDS[:12]), " ".join(WORDS[:11])]
    below_threshold = [" ".join(WORDS[20:31]), " ".join(WORDS[20:30])]
    duplicate_id_rows = [
        (50, "x y z"),
        (50, "x y z"),
        (50, "other"),
        (None, "x y z"),
        (None, "alone"),
    ]
    return [*enumerate(texts + at_threshold + below_threshold), *duplicate_id_rows]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, make_edge_case_rows()), SimilarityConfig(3, 0.9)
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force(
        make_edge_case_rows(), 3, 90
    )


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(
        create_documents_df(spark, make_edge_case_rows()), SimilarityConfig(3, 0.9)
    ).collect()
    expected = [0, 1, 2, 3, 5, 6, 7, 8, 9, 11, 13, 14, 50, 50, None]
    assert Counter(row.doc_id for row in deduplicated) == Counter(expected)
    assert preserves_conflicting_columns(deduplicated)


def test_large_cluster_avoids_quadratic_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_candidates = jaccard._SimilaritySelfJoin._candidates

    def candidates_spy(self, pairs, signatures):
        pair_counts.append(pairs.count())
        return original_candidates(self, pairs, signatures)

    monkeypatch.setattr(jaccard._SimilaritySelfJoin, "_candidates", candidates_spy)
    rng = random.Random(7)
    base_text = generate_text(rng, 150)
    rows = [
        (doc_id, apply_random_edits(rng, base_text, doc_id % 7))
        for doc_id in range(4000)
    ]
    actual = find_near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(3, 0.9)
    ).collect()
    assert {row.component_id for row in actual if row.doc_id % 7 <= 2} == {0}
    assert sum(pair_counts) < 2 * len(rows)


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_jaccard_groups_query_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.jaccard_groups(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows, 3, 90)
