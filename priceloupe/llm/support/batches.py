"""Utilities for running NumPy code over Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20


def chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text array into slices of about ``chunk_bytes`` bytes, never splitting a value."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_bytes
    boundaries = [*np.flatnonzero(run_starts(chunk_ids)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def chunk_udf(
    function: Callable[[list], pa.Array | Sequence],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that takes a list of texts and returns a value for each.

    Results are streamed chunk by chunk to avoid buffering the output of a whole batch.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts, chunk_bytes):
                yield pa.array(function(texts[chunk].to_pylist()), arrow_type)
        # Release unused memory, since the Python worker is reused across tasks.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, spark_type)


def text_udf(function: Callable, result_type: str) -> Callable[[Column], Column]:
    """Like :func:`chunk_udf`, for a function that is vectorised within a single text."""
    return chunk_udf(lambda texts: [function(text) for text in texts], result_type)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the batches as Python tuples, converting one row at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like ``np.unique``, but always by sorting (several times faster on hashes)."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
