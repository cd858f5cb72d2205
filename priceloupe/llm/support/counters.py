"""Count hashed features across a corpus in a fixed-size array of buckets."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from priceloupe.llm.support.batches import iter_rows

_NUM_SLICES = 1024
_SCHEMA = "slice long, counts binary"


def count_buckets(
    df: DataFrame, get_buckets: Callable[..., np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count the rows that map to each bucket, capped at ``2**32 - 1``.

    ``get_buckets`` maps a row's column values to bucket indices. Each task computes partial counts,
    which are shuffled as compressed slices and summed in parallel. Only the totals
    (``4 * num_buckets`` bytes) are collected to the driver, regardless of the row count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(num_buckets, np.uint32)
        for row in iter_rows(batches):
            partial_counts[get_buckets(*row)] += 1
        yield _pack_counts(enumerate(np.array_split(partial_counts, _NUM_SLICES)))

    summed = (
        df.mapInArrow(count_partition, _SCHEMA)
        .repartition("slice")
        .mapInArrow(_sum_counts, _SCHEMA)
    )
    totals = np.zeros(num_buckets, np.uint32)
    slices = np.array_split(totals, _NUM_SLICES)
    for slice_id, counts in summed.collect():
        slices[slice_id][:] = _unpack_counts(counts)
    return totals


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for slice_id, counts in iter_rows(batches):
        sums[slice_id] = _unpack_counts(counts).astype(np.int64) + sums.get(slice_id, 0)
    yield _pack_counts(
        (slice_id, totals.clip(max=2**32 - 1)) for slice_id, totals in sums.items()
    )


def _pack_counts(slices: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Byte-shuffle and compress each slice of counts, skipping all-zero slices.

    Counts compress better with all low bytes first and the mostly zero high bytes last.
    """
    byte_planes = {
        slice_id: counts.astype("<u4")[:, None].view("u1").T
        for slice_id, counts in slices
        if counts.any()
    }
    columns = [
        list(byte_planes),
        [zstandard.compress(planes.tobytes(), 1) for planes in byte_planes.values()],
    ]
    return pa.record_batch(
        columns, pa.schema({"slice": pa.int64(), "counts": pa.binary()})
    )


def _unpack_counts(counts: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(counts), np.uint8).reshape(4, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<u4")
