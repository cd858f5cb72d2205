"""64-bit word and n-gram hashes that are deterministic across machines."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio. It is odd, so multiplying by it permutes the 64-bit integers.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes | str]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashed_words: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each n-gram, or an empty array if there are fewer than ``n`` words."""
    num_ngrams = max(len(hashed_words) - n + 1, 0)
    hashes = hashed_words[:num_ngrams].copy()
    for offset in range(1, n):
        hashes *= HASH_MULTIPLIER
        hashes += hashed_words[offset : offset + num_ngrams]
    return hashes
