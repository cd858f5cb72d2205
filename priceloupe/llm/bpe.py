"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are pre-tokenized into pieces with a regex. A batch's distinct pieces are bucketed by length
into padded matrices of token ids. On each iteration, every row merges its leftmost lowest-rank pair
and shifts left; rows with no remaining merges are removed. Only the two pairs adjacent to a merge
are looked up again, in an open-addressing hash table. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloupe.llm.support.batches import chunk_udf, concat_ranges
from priceloupe.llm.support.hashing import HASH_MULTIPLIER
from priceloupe.llm.support.steps import encode_utf8, with_struct_fields

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken does not classify them as letters or digits,
# and token ids must not depend on the version of `regex` installed on an executor.
_NEWER_LETTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4"
    "\ua7dd\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959"
    "\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    "\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U00016ff4-\U00016ff6"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2"
    "\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# The leading range is a cheap prefilter that lets the search skip ordinary text quickly.
_NEWER_LETTER = re.compile(
    f"[{_NEWER_LETTERS[0]}-{_NEWER_LETTERS[-1]}](?<=[{_NEWER_LETTERS}])"
)

_NO_MERGE = np.iinfo(np.int32).max
_PADDING_ID = _NO_MERGE
_MAX_MATRIX_WIDTH = 4096
_CHUNK_BYTES = 2 << 20
_DECODE_BATCH_SIZE = 512


class PairTable:
    """Linear-probing hash table that maps token id pairs to the id of their concatenation."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged_ids: np.ndarray):
        self._bits = (4 * len(merged_ids) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_empty = self._keys[slots] == -1
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged_ids[inserted]
            keys = keys[~inserted]
            merged_ids = merged_ids[~inserted]
            slots = self._after(slots[~inserted])

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged id, which is also its rank, or ``_NO_MERGE`` if not found."""
        keys, slots = self._hashed(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != -1)]
            slots[pending] = self._after(slots[pending])
        return self._merged[slots].reshape(left.shape)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * HASH_MULTIPLIER >> (64 - self._bits)).view(
            np.int64
        )

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class Vocabulary:
    """Byte-level BPE vocabulary in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self._pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local file with one base64 token and rank per line. Only the driver needs it."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(line[0]): int(line[1]) for line in lines if line}, pattern
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode UTF-8 texts as token ids. Invalid bytes are read as the replacement character."""
        pretokenized = (self._split(text.decode(errors="replace")) for text in texts)
        pieces = pa.array(pretokenized, pa.list_(pa.binary()), size=len(texts))
        dict_array = pieces.flatten().dictionary_encode()
        encoded = self._encode_pieces(dict_array.dictionary).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(pieces.offsets), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or null if it is null or contains an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize the text using Unicode 16 character classes."""
        if text.isascii() or not _NEWER_LETTER.search(text):
            return self._pattern.findall(text)
        masked = _NEWER_LETTER.sub("\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        # Each piece's merged ids are written in place, starting at its byte offset.
        ids = self._byte_ids[data]

        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]], lengths[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )
        buckets = np.where(
            lengths > _MAX_MATRIX_WIDTH, 0, np.ceil(np.log2(lengths.clip(min=1)))
        )
        for piece_index in np.flatnonzero(lengths > _MAX_MATRIX_WIDTH):
            merged_ids = self._merge_overlong(pieces[piece_index].as_py())
            ids[starts[piece_index] :][: len(merged_ids)], lengths[piece_index] = (
                merged_ids,
                len(merged_ids),
            )

        for bucket in np.unique(buckets[buckets > 0]):
            piece_indices = np.flatnonzero(buckets == bucket)
            token_mask = np.arange(2 ** int(bucket) + 1) < lengths[piece_indices, None]
            matrix = np.full(token_mask.shape, _PADDING_ID, np.int32)
            matrix[token_mask] = ids[
                concat_ranges(starts[piece_indices], lengths[piece_indices])
            ]
            for row_indices, padded_ids in self._merge(matrix):
                finished = piece_indices[row_indices]
                lengths[finished] = (padded_ids != _PADDING_ID).sum(axis=1)
                ids[concat_ranges(starts[finished], lengths[finished])] = padded_ids[
                    padded_ids != _PADDING_ID
                ]

        offsets = np.append(0, lengths.cumsum())
        return pa.ListArray.from_arrays(offsets, ids[concat_ranges(starts, lengths)])

    def _merge(self, matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to right-padded rows, yielding row indices and ids as rows finish."""
        row_indices = np.arange(len(matrix))
        ranks = self._pairs.find(matrix[:, :-1], matrix[:, 1:])
        while len(row_indices):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            active = merged_ids != _NO_MERGE
            if not active.all():
                yield row_indices[~active], matrix[~active]
                row_indices = row_indices[active]
                matrix = matrix[active]
                ranks = ranks[active]
                merge_pos = merge_pos[active]
                merged_ids = merged_ids[active]

            rows = np.arange(len(merge_pos))
            shift_mask = np.arange(ranks.shape[1]) > merge_pos[:, None]
            matrix = np.where(shift_mask, matrix[:, 1:], matrix[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            matrix[rows, merge_pos] = merged_ids
            for pair_pos in (np.maximum(merge_pos - 1, 0), merge_pos):
                ranks[rows, pair_pos] = self._pairs.find(
                    matrix[rows, pair_pos], matrix[rows, pair_pos + 1]
                )

    def _merge_overlong(self, piece: bytes) -> list[int]:
        """Apply BPE merges using a heap, since the matrix approach is quadratic in piece length."""
        ranks = {token: rank for rank, token in enumerate(self._tokens.to_pylist())}
        ends = list(range(1, len(piece) + 2))
        prev_starts = list(range(-1, len(piece) + 1))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            end = ends[ends[start]]
            if end <= len(piece) and piece[start:end] in ranks:
                heapq.heappush(heap, (ranks[piece[start:end]], start, end))

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start:
                    push_candidate(prev_starts[start])
                push_candidate(start)
        return [ranks[piece[start:end]] for start, end in enumerate(ends[:-1]) if end]


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and their count, ``n_tokens``.

    Existing columns with those names are replaced; all others are preserved. Null or empty texts
    produce no tokens, and special tokens are encoded as ordinary text. Rows are encoded
    independently, so duplicate rows and empty tables need no special handling.
    """
    ids = chunk_udf(vocabulary.encode, "array<int>", _CHUNK_BYTES)(
        encode_utf8(text_column)
    )
    encoded_df = with_struct_fields(documents, F.struct(ids.alias("token_ids")))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, replacing any column of that name.

    The result is null if the list is null or contains a null or unknown id. It is binary rather
    than a string because a slice of a token sequence may end inside a multi-byte character.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_SIZE):
                yield vocabulary.decode(ids.slice(start, _DECODE_BATCH_SIZE))

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")(ids_column))


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, to check that a corpus round-trips through the tokenizer.

    Adds ``n_tokens``, the ids ``packed`` as little-endian 32-bit integers (the training shard
    format), and the ``decoded`` bytes. Edge cases are handled as in :func:`encode_texts`.
    """

    def round_trip(texts: list[bytes]) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        buffers = 4 * ids.offsets.to_numpy(), np.asarray(ids.values, "<i4")
        packed = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )
        fields = [ids.value_lengths().cast(pa.int64()), packed, vocabulary.decode(ids)]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "packed", "decoded"])

    round_trip_udf = chunk_udf(
        round_trip, "n_tokens long, packed binary, decoded binary", _CHUNK_BYTES
    )
    return with_struct_fields(documents, round_trip_udf(encode_utf8(text_column)))
