"""Test BPE encoding against tiktoken and verify that decoding round-trips."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from priceloupe.llm import queries
from priceloupe.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_tokens, encode_texts
from tests.llm.corpora import (
    create_documents_df,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_text,
)


def load_encoders(name):
    path = Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return Vocabulary.load(str(path)), tiktoken.Encoding(name, **options)


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def encoders(request):
    return load_encoders(request.param)


def assert_matches_tiktoken(encoders, texts):
    vocabulary, reference = encoders
    token_ids = vocabulary.encode([text.encode() for text in texts])
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("aab e's\n\t\x1c .=1é漢😀") | st.text()))
def test_matches_tiktoken_on_arbitrary_text(encoders, texts):
    assert_matches_tiktoken(encoders, texts)


def test_matches_tiktoken_across_unicode_code_points(encoders):
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    chunks = (
        characters[start : start + 4096] for start in range(0, len(characters), 4096)
    )
    assert_matches_tiktoken(
        encoders, ["".join(f"{char}'s " for char in chunk) for chunk in chunks]
    )


def test_matches_tiktoken_on_ties_special_tokens_and_varied_piece_lengths(encoders):
    rng = random.Random(0)
    runs = [
        char * length
        for char in "a ="
        for length in (2, 3, 5, 64, 65, 4096, 4097, 9001)
    ]
    words = ["".join(rng.choices("etaoinsé", k=length)) for length in (31, 700, 30_000)]
    assert_matches_tiktoken(encoders, ["", "<|endoftext|>", *runs, *words])


def test_piece_in_vocabulary_is_encoded_without_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    assert Vocabulary(ranks).encode([b"abc", b"abcd"]).to_pylist() == [
        [300],
        [*b"abcd"],
    ]
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_invalid_token_ids_decode_to_null():
    vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"ab": 300})
    token_ids = pa.array(
        [[300, 99], [], None, [None], [-1], [299], [301]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(token_ids).to_pylist() == [
        b"abc",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]


def test_handles_edge_case_rows(spark):
    vocabulary, reference = load_encoders("byte_bpe_50k")
    long_text = generate_text(random.Random(1), 400_000)
    rows = [(1, None), (2, ""), (None, "twice"), (None, "twice"), (3, long_text)]
    decoded_df = decode_tokens(
        encode_texts(create_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    actual = decoded_df.collect()
    assert [row.token_ids for row in actual] == [
        reference.encode_ordinary(text or "") for _, text in rows
    ]
    assert [row.decoded.decode() for row in actual] == [text or "" for _, text in rows]
    assert preserves_conflicting_columns(actual)
    assert encode_texts(create_documents_df(spark, []), vocabulary).collect() == []


def test_bpe_round_trip_query_on_sample_data(spark, larger_dir):
    _, reference = load_encoders("byte_bpe_50k")
    expected = []
    for row in queries.read_table(spark, larger_dir, "documents").collect():
        token_ids = reference.encode_ordinary(row.text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), row.text.encode()
        expected.append(
            (
                row.doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(queries.bpe_round_trip(spark, larger_dir).collect()) == sorted(
        expected
    )
