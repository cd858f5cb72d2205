"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Ranks are precomputed only for a sample of the suffixes: those whose position falls in a difference
cover. Any two suffixes reach sampled positions at a small common offset, so comparing them takes
a few machine words and one pair of ranks, regardless of their common prefix length. The suffix
array is then generated one bucket at a time and is never fully materialized.
"""

from collections.abc import Iterator

import numpy as np

from priceloupe.llm.support.batches import run_starts, sorted_distinct

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 16
DIFFERENCE_COVER = (0, 1, 2, 5, 8)
MIN_DEPTH = 2 * PERIOD

_WORD_BYTES = 8
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_STEPS_TO_COVER = np.array(
    [
        min(
            n
            for n in range(PERIOD)
            if (a + n) % PERIOD in DIFFERENCE_COVER
            and (b + n) % PERIOD in DIFFERENCE_COVER
        )
        for a in range(PERIOD)
        for b in range(PERIOD)
    ]
)


class SuffixSorter:
    """Sorts suffixes of ``text`` by their first ``depth`` bytes."""

    def __init__(self, text: bytes, depth: int):
        if depth < MIN_DEPTH:
            raise ValueError(f"depth must be at least {MIN_DEPTH}")
        num_periods = len(text) // PERIOD + 1
        padded = text + bytes(2 * PERIOD)
        self._words = np.ndarray(
            len(padded) - _WORD_BYTES + 1, ">u8", padded, strides=(1,)
        )
        # Rank a prefix shorter than depth, so that no comparison reads past depth.
        ranked_periods = (depth - PERIOD + 1) // PERIOD
        self._ranks = self._rank_sample(num_periods, ranked_periods)
        last_word_offset = depth - _WORD_BYTES
        self._tail = [
            *range(ranked_periods * PERIOD, last_word_offset, _WORD_BYTES),
            last_word_offset,
        ]

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = 1 << 15
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of the given positions in order, in buckets of ~``bucket_size``.

        Each bucket is paired with a mask that is true where a suffix matches the previous one in
        its first ``depth`` bytes. Every position must have at least ``depth`` bytes remaining.
        """
        prefixes = self._word(suffixes)
        stride = max(bucket_size // 64, 1)
        splitters = sorted_distinct(
            np.sort(prefixes[::stride])[:: bucket_size // stride]
        )
        bucket_ids = np.searchsorted(splitters, prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        del prefixes
        for bucket_id in range(len(splitters) + 1):
            yield self._sort_bucket(suffixes[np.flatnonzero(bucket_ids == bucket_id)])

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _rank_sample(self, num_periods: int, ranked_periods: int) -> np.ndarray:
        """Rank sampled suffixes by their first ``ranked_periods`` periods using prefix doubling."""
        sample = (np.arange(num_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        first, second = (
            _dense_ranks(self._word(sample + offset)) for offset in (0, _WORD_BYTES)
        )
        ranks = _dense_ranks(first << 32 | second)
        prefix_periods = 1
        while prefix_periods < ranked_periods:
            shift = min(prefix_periods, ranked_periods - prefix_periods)
            shifted_ranks = ranks[shift * len(DIFFERENCE_COVER) :]
            pairs = ranks << 32
            pairs[: len(shifted_ranks)] |= shifted_ranks
            ranks = _dense_ranks(pairs)
            prefix_periods = prefix_periods + shift
        return ranks.astype(np.int32)

    def _sort_bucket(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first word, then partition all tied groups at once around random pivots."""
        prefixes = self._word(suffixes)
        order = np.argsort(prefixes)
        suffixes = suffixes[order]
        is_group_start = run_starts(prefixes[order])
        tied = np.flatnonzero(~_is_singleton(is_group_start))
        rng = np.random.default_rng(0)
        while len(tied):
            tied_suffixes = suffixes[tied]
            starts = np.flatnonzero(is_group_start[tied])
            sizes = np.diff(starts, append=len(tied))
            pivots = tied_suffixes[
                starts + (rng.random(len(sizes)) * sizes).astype(np.intp)
            ]
            comparisons = self._compare(tied_suffixes, np.repeat(pivots, sizes))
            partition_ids = np.repeat(3 * starts, sizes) + comparisons
            order = np.argsort(partition_ids, kind="stable")
            suffixes[tied], is_group_start[tied] = tied_suffixes[order], run_starts(
                partition_ids[order]
            )
            tied = tied[
                (comparisons[order] != 0) & ~_is_singleton(is_group_start[tied])
            ]
        return suffixes, ~is_group_start

    def _compare(self, suffixes: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Compare each suffix with its pivot, returning -1, 0 or 1. Assumes equal first words."""
        non_pivots = np.flatnonzero(suffixes != pivots)
        pairs = np.stack([suffixes[non_pivots], pivots[non_pivots]])
        residues = pairs & (PERIOD - 1)
        sampled = pairs + _STEPS_TO_COVER[residues[0] * PERIOD + residues[1]]
        sample_indices = (
            sampled // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[sampled & (PERIOD - 1)]
        )
        ranks = self._ranks[sample_indices]
        tail = (self._word(pairs + offset) for offset in self._tail)
        # Compare lexicographically: each key outweighs all later keys combined.
        weighted_sum = np.zeros(len(non_pivots), np.int8)
        for left, right in (self._word(pairs + _WORD_BYTES), ranks, *tail):
            weighted_sum = (
                2 * weighted_sum
                + (left > right).view(np.int8)
                - (left < right).view(np.int8)
            )
        comparisons = np.zeros(len(suffixes), np.int8)
        comparisons[non_pivots] = np.sign(weighted_sum)
        return comparisons


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_starts(keys[order]))
    return ranks


def _is_singleton(is_group_start: np.ndarray) -> np.ndarray:
    return is_group_start & np.append(is_group_start[1:], True)
