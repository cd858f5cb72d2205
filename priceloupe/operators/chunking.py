"""Sample a DataFrame or split it into randomized chunks."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloupe.functions.numbers import ceil_div, floor_div
from priceloupe.operators.shuffling import (
    DEFAULT_SEED,
    rank_by_digest,
    rank_by_permutation,
)

ROWS_PER_CHUNK = 5_000


def count_chunks(df: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Return a single row with the total ``row_count`` and the required ``chunk_count``."""
    _require_positive(rows_per_chunk)
    total = F.count("*")
    return df.agg(
        total.alias("row_count"), ceil_div(total, rows_per_chunk).alias("chunk_count")
    )


def chunk_number(rows_per_chunk: int = ROWS_PER_CHUNK) -> Column:
    """Derive a zero-based ``chunk_no`` from ``shuffle_rank``. Only the last chunk can be short."""
    _require_positive(rows_per_chunk)
    return floor_div(F.col("shuffle_rank") - 1, rows_per_chunk).alias("chunk_no")


def assign_chunks(
    df: DataFrame,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    key: str = "id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``shuffle_rank`` and ``chunk_no``, determined only by the key values and the seed."""
    return rank_by_digest(df, key, seed).select("*", chunk_number(rows_per_chunk))


def assign_round_robin_groups(
    df: DataFrame, max_size: int = ROWS_PER_CHUNK, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``shuffle_rank`` and ``group_no`` without requiring a key column.

    Rows are assigned round-robin to the fewest groups that satisfy ``max_size``, so group sizes
    differ by at most one.
    """
    _require_positive(max_size)
    shuffled_df, row_count = rank_by_permutation(df, seed)
    num_groups = -(-row_count // max_size)
    return shuffled_df.withColumn("group_no", (F.col("shuffle_rank") - 1) % num_groups)


def sample_exactly(
    df: DataFrame, size: int = ROWS_PER_CHUNK, key: str = "id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Selects the rows with the lowest seeded hashes of ``key``, which must be unique. A plain sort
    and limit would send ``size`` rows from every task to a single task, so rows are pre-filtered
    by a hash threshold. The threshold is doubled until enough rows pass the filter.
    """
    _require_positive(size)
    normalized_hash = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    threshold = (size + 4 * math.sqrt(size)) / max(df.count(), 1)
    while threshold < 1 and df.filter(normalized_hash <= threshold).count() < size:
        threshold *= 2
    return (
        df.filter(normalized_hash <= threshold)
        .orderBy(normalized_hash, key)
        .limit(size)
    )


def _require_positive(row_count: int) -> None:
    if row_count < 1:
        raise ValueError(f"the number of rows must be at least 1, not {row_count}")
