"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Two token sequences are covered with *tiles*: the longest common run is marked in both, then the
longest among the unmarked tokens, and so on. No token is used twice, and the order of the tiles
does not matter, so a passage is recognised even with its sentences shuffled.
"""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from priceloupe.llm.support.hashing import HASH_MULTIPLIER

_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


class Tile(NamedTuple):
    """A run of tokens that the pattern and the text have in common."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """Tokens with a mask of marked positions and prefix sums for O(1) window hashing."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        weighted = tokens * np.full(len(tokens), HASH_MULTIPLIER).cumprod()
        self._sums = np.append(np.uint64(0), weighted.cumsum())
        self._unscale = np.full(len(tokens), _MULTIPLIER_INVERSE).cumprod()

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and Karp-Rabin hash of each window with no marked tokens."""
        marked_counts = np.append(0, self.marked.cumsum())
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unscale[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Earlier tiles are at least as long as the window, so checking its endpoints is sufficient.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles of at least ``min_match`` tokens between two arrays of 64-bit token hashes.

    Tiles are ordered by descending length, then by pattern position, then by text position.
    """
    sequences = _TokenSequence(pattern), _TokenSequence(text)
    tiles: list[Tile] = []
    length = min(len(pattern), len(text))
    while length := _longest_match_length(*sequences, min_match, length):
        tiles += _mark_tiles(*sequences, length)
        length -= 1
    return tiles


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Return the length of the longest unmarked match within the bounds, or 0 if there is none.

    Binary search on the length stays fast on repetitive text, unlike extending every match.
    """
    best_length, length = 0, max_length
    while min_length <= max_length:
        pattern_hashes = pattern.free_windows(length)[1]
        if (
            len(pattern_hashes)
            and np.isin(pattern_hashes, text.free_windows(length)[1]).any()
        ):
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_length


def _mark_tiles(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    pattern_starts, pattern_hashes = pattern.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    in_pattern = np.isin(text_hashes, pattern_hashes)
    text_starts_by_hash: dict[int, deque[int]] = defaultdict(deque)
    for text_start, window_hash in zip(
        text_starts[in_pattern].tolist(), text_hashes[in_pattern].tolist()
    ):
        text_starts_by_hash[window_hash].append(text_start)

    tiles = []
    for pattern_start, window_hash in zip(
        pattern_starts.tolist(), pattern_hashes.tolist()
    ):
        candidates = text_starts_by_hash[window_hash]
        while candidates and not text.is_free(candidates[0], length):
            candidates.popleft()
        for text_start in candidates if pattern.is_free(pattern_start, length) else ():
            pattern_span = slice(pattern_start, pattern_start + length)
            text_span = slice(text_start, text_start + length)
            if (
                text.is_free(text_start, length)
                and (pattern.tokens[pattern_span] == text.tokens[text_span]).all()
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append(Tile(pattern_start, text_start, length))
                break
    return tiles
