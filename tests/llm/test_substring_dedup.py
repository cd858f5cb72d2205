"""Compare suffix sorting and substring deduplication with brute-force window counting."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from priceloupe.llm import queries
from priceloupe.llm.substring_dedup import remove_repeated_passages
from priceloupe.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
)


def brute_force(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[n : n + length] for data in encoded for n in range(len(data) - length + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if window_counts[data[offset : offset + length]] > 1:
                mask[offset : offset + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        yield tuple((run[0], run[-1] + 1) for run in runs), remaining


def assert_matches_brute_force(spark, rows, length, **options):
    result = remove_repeated_passages(
        create_documents_df(spark, rows), length, **options
    ).collect()
    expected = zip(rows, brute_force([text for _, text in rows], length))
    actual = (
        ((r.doc_id, r.text), (tuple(map(tuple, r.removed)), bytes(r.kept)))
        for r in result
    )
    assert Counter(actual) == Counter(expected)
    assert preserves_conflicting_columns(result)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 37, b"ab" * 20, b"\0" * 21, b"\xff", b"b"]), max_size=40
    ),
    st.integers(32, 210),
    st.sampled_from([1, 16, 1000]),
)
def test_concatenated_buckets_form_suffix_array(parts, depth, bucket_size):
    text = b"".join(parts)
    starts = np.arange(len(text) - depth + 1)
    buckets = SuffixSorter(text, depth).buckets(starts, bucket_size)
    suffixes, matches_previous = map(np.concatenate, zip(*buckets))
    windows = [text[offset : offset + depth] for offset in suffixes]
    assert sorted(suffixes) == list(starts)
    assert windows == sorted(windows)
    assert list(matches_previous) == [a == b for a, b in zip([None, *windows], windows)]


def test_handles_edge_case_rows_and_length_boundary(spark):
    rng = random.Random(1)
    passage, short_passage, split_passage, duplicate_text = (
        generate_text(rng, 80) for _ in range(4)
    )
    long_text = generate_text(rng, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"<{passage[:200]}>{short_passage[:199]}<"),
        (4, f"[{passage[:200]}]{short_passage[:199]}["),
        (5, split_passage[:150]),
        (6, split_passage[150:]),
        (7, split_passage[:300]),
        (8, "z" * 201),
        (9, "y" * 200),
        (10, "é" + "漢字😀" * 30 + "è"),
        (11, long_text + long_text[32_700:33_000]),
        (12, duplicate_text),
        (12, duplicate_text),
        (12, generate_text(rng, 50)),
        (None, long_text[98_250:98_500]),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize(
    "length, shard_bytes", [(200, 1 << 20), (200, 2048), (45, 1024)]
)
def test_handles_near_duplicates_and_skewed_passages(
    spark, no_broadcast, length, shard_bytes
):
    rng = random.Random(length)
    hot_passage = generate_text(rng, 60)
    line = generate_text(rng, length // 9)
    original = generate_text(rng, 200)
    texts = [
        f"{generate_text(rng, 20)} {hot_passage} {generate_text(rng, 20)}"
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(rng, 30, 'ab')} {line} {generate_text(rng, 30, 'ab')}"
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, original, n % 6) for n in range(50)]
    texts += [f"{n}{'tick tock ' * 20 * n}" for n in range(1, 12)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), length, shard_bytes=shard_bytes
    )


def test_accepts_empty_input_and_rejects_length_below_minimum(spark):
    assert_matches_brute_force(spark, [], 200)
    with pytest.raises(ValueError):
        remove_repeated_passages(create_documents_df(spark, []), 8)


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "documents").collect()
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            digest,
        )
        for row, (spans, remaining) in zip(
            rows, brute_force([row.text for row in rows], 200)
        )
        for digest in [hashlib.sha256(remaining).hexdigest()]
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )
