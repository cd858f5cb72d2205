"""Exact substring deduplication: remove long passages repeated in a corpus (Lee et al., 2022).

A *window* is a substring of ``min_length`` bytes. It is a duplicate if it matches an adjacent entry
in the suffix array. A corpus-wide suffix array is too large for one machine, so the suffixes are
sharded in a way that co-locates identical windows:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length substrings. Identical
   windows have the same anchor, and a run of consecutive windows usually shares one. Runs whose
   anchor is unique cannot be duplicates and are not sorted.
2. All runs with the same anchor are assigned to the shard of its first occurrence. Adjacent runs
   of a duplicated passage are therefore shuffled together as one text segment.
3. Each shard's suffix array is built bucket by bucket; see :mod:`priceloupe.llm.suffix_array`.
4. A skewed anchor, with too many runs for one shard, is flagged ``crowded`` and salted across
   several shards. Each emits one representative (``witness``) per distinct window, and the
   representatives are matched by SHA-256.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloupe.llm.suffix_array import MIN_DEPTH, SuffixSorter
from priceloupe.llm.support.batches import (
    chunks,
    concat_ranges,
    run_starts,
    find_true_runs,
)
from priceloupe.llm.support.hashing import HASH_MULTIPLIER
from priceloupe.llm.support.steps import (
    left_join_lookup,
    row_key,
    prepare_for_skew_join,
    materialise_lookup,
    stored_steps,
    encode_utf8,
    with_struct_fields,
)
from priceloupe.storage import materialize

_WINDOWS_PER_BLOCK = 1 << 15
_WINDOWS_PER_RUN = 256
_MIN_SPAN_BITS = 8


def remove_repeated_passages(
    documents: DataFrame,
    min_length: int = 200,
    shard_bytes: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Adds ``removed``, the maximal removed byte ranges as half-open ``(start, end)`` intervals, and
    ``kept``, the remaining bytes, which may split a multi-byte character. Existing columns with
    those names are replaced; all others are preserved. Every occurrence is removed, including
    overlapping ones and ones in the same document, and no match spans a document boundary.
    ``shard_bytes`` controls memory use and does not affect the result.

    Each row is a separate document regardless of its id: duplicate rows match each other and null
    ids are allowed. Null text is treated as empty, and empty input produces an empty result.
    """
    if min_length < MIN_DEPTH:
        raise ValueError(f"min_length must be at least {MIN_DEPTH}")
    join_key = row_key(id_column, text_column)
    texts = documents.select(
        join_key.alias("key"), encode_utf8(text_column).alias("text")
    )
    base_schema = f"key {texts.schema['key'].dataType.simpleString()}, start int"

    with stored_steps(documents.sparkSession, "passages") as work_folder:
        runs = texts.mapInArrow(
            partial(_extract_anchored_runs, length=min_length),
            f"{base_schema}, windows int, anchor long, periodic boolean",
        )
        shard_assignments = materialize(
            _assign_shards(materialize(runs, work_folder), shard_bytes), work_folder
        )
        segments = texts.join(shard_assignments, "key").mapInArrow(
            partial(_extract_segments, length=min_length),
            f"{base_schema}, shard long, crowded boolean, piece binary",
        )
        shard_results = segments.repartition("shard").sortWithinPartitions("shard")
        shard_results = shard_results.mapInArrow(
            partial(_search_shards, length=min_length, shard_bytes=shard_bytes),
            f"{base_schema}, windows int, repeated boolean, witness binary",
        )
        repeated_runs = _resolve_skewed_shards(
            materialize(shard_results, work_folder), min_length
        )
        spans = materialise_lookup(_merge_spans(repeated_runs, min_length))

    joined, spans_column = left_join_lookup(documents, join_key, spans)
    remove_spans_udf = F.arrow_udf(_remove_spans, "binary")
    spans = F.coalesce(F.col(spans_column), F.array())
    result = F.struct(
        spans.alias("removed"),
        remove_spans_udf(encode_utf8(text_column), spans).alias("kept"),
    )
    return with_struct_fields(joined, result).drop(spans_column)


def _extract_anchored_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            block_runs = [
                (row_index, _find_block_runs(text, block_start, length))
                for row_index, text in enumerate(
                    batch["text"][chunk].to_pylist(), chunk.start
                )
                for block_start in range(0, len(text) - length + 1, _WINDOWS_PER_BLOCK)
            ]
            if block_runs:
                row_indices, blocks = zip(*block_runs)
                keys = batch["key"].take(
                    np.repeat(row_indices, [len(block[0]) for block in blocks])
                )
                columns = [keys, *map(np.concatenate, zip(*blocks))]
                yield pa.record_batch(
                    columns, ["key", "start", "windows", "anchor", "periodic"]
                )


def _find_block_runs(
    text: bytes, block_start: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return each run's start, size and anchor, and whether the anchor recurs within the run."""
    block = text[block_start : block_start + _WINDOWS_PER_BLOCK + length - 1]
    hashes = np.ndarray(len(block) - 7, "<u8", block, strides=(1,)) * HASH_MULTIPLIER
    for shift in _doubling_shifts(8, length // 2):
        hashes ^= hashes >> 29
        hashes = hashes[:-shift] * HASH_MULTIPLIER + hashes[shift:]
    hashes = anchors = hashes.view(np.int64)
    for shift in _doubling_shifts(1, length - length // 2 + 1):
        anchors = np.minimum(anchors[:-shift], anchors[shift:])

    starts = np.flatnonzero(run_starts(anchors))
    num_splits = (np.diff(starts, append=len(anchors)) - 1) // _WINDOWS_PER_RUN + 1
    if num_splits.max() > 1:
        starts = np.repeat(starts, num_splits) + _WINDOWS_PER_RUN * concat_ranges(
            0 * num_splits, num_splits
        )
    # If the minimum hash slides out of the window but the anchor is unchanged, it must occur again.
    recurs = np.append(
        (hashes[: len(anchors) - 1] == anchors[1:]) & (anchors[:-1] == anchors[1:]),
        False,
    )
    sizes = np.diff(starts, append=len(anchors)).astype(np.int32)
    is_periodic = np.logical_or.reduceat(recurs, starts)
    return (starts + block_start).astype(np.int32), sizes, anchors[starts], is_periodic


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield offsets for combining ranges, at most doubling ``width`` up to ``target_width``."""
    while width < target_width:
        shift = min(width, target_width - width)
        yield shift
        width += shift


def _assign_shards(runs: DataFrame, shard_bytes: int) -> DataFrame:
    """Return each document's candidate duplicate runs with their shard ids, sorted by offset."""
    global_position = F.shiftleft(F.xxhash64("key"), 31) + F.col("start")
    anchors = (
        runs.groupBy("anchor")
        .agg(
            F.sum(1 + F.col("periodic").cast("int")).alias("copies"),
            F.min(global_position).alias("home"),
        )
        .filter("copies > 1")
    )
    # A shard covers a span of the document where the anchor first occurs, narrower for frequent
    # anchors. Counts are rounded up to powers of 16 so that adjacent anchors usually share a span.
    count_bits = F.ceil(F.log2("copies")).cast("int")
    shard_bits = shard_bytes.bit_length() - 1
    span_bits = F.greatest(
        shard_bits - 4 * F.ceil(count_bits / 4), F.lit(_MIN_SPAN_BITS)
    )
    num_salts = F.pow(2, F.greatest(count_bits + _MIN_SPAN_BITS - shard_bits, F.lit(0)))
    salt = F.pmod(F.xxhash64("key", F.shiftright("start", 14)), num_salts.cast("long"))
    span = F.call_function("shiftright", F.col("home"), span_bits.cast("int"))
    shard = F.xxhash64(span, span_bits, num_salts, salt)
    run = F.struct(
        "start", "windows", shard.alias("shard"), (num_salts > 1).alias("crowded")
    )
    runs_by_document = runs.join(prepare_for_skew_join(anchors), "anchor").groupBy(
        "key"
    )
    return runs_by_document.agg(F.sort_array(F.collect_set(run)).alias("runs"))


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract one text segment per sequence of consecutive runs assigned to the same shard."""
    for rows in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        row_indices = np.repeat(np.arange(len(rows)), rows["runs"].value_lengths())
        start, windows, shard, is_skewed = map(
            np.asarray, rows["runs"].flatten().flatten()
        )
        is_segment_start = run_starts(row_indices) | run_starts(shard)
        is_segment_start[1:] |= start[1:] != (start + windows)[:-1]
        first_runs = np.flatnonzero(is_segment_start)
        ends = start[first_runs] + np.add.reduceat(windows, first_runs) + length - 1
        texts = rows["text"].to_pylist()
        segments = [
            texts[i][a:b]
            for i, a, b in zip(row_indices[first_runs], start[first_runs], ends)
        ]
        columns = [
            rows["key"].take(row_indices[first_runs]),
            start[first_runs],
            shard[first_runs],
            is_skewed[first_runs],
        ]
        yield pa.record_batch(
            [*columns, segments], ["key", "start", "shard", "crowded", "piece"]
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Search shards for repeated windows, combining small shards into one suffix sort.

    A skewed shard can be split at any row, because its representatives are matched later.
    """
    buffer: list[pa.RecordBatch] = []
    buffered_bytes, last_shard = 0, None
    for batch in batches:
        start = 0
        columns = batch["shard"], batch["crowded"], pc.binary_length(batch["piece"])
        for row_index, (shard, is_skewed, segment_bytes) in enumerate(
            zip(*(c.to_pylist() for c in columns))
        ):
            if buffered_bytes >= shard_bytes // 2 and (
                is_skewed or shard != last_shard
            ):
                yield from _find_repeated_windows(
                    pa.concat_batches([*buffer, batch[start:row_index]]), length
                )
                buffer, buffered_bytes, start = [], 0, row_index
            buffered_bytes = buffered_bytes + segment_bytes
            last_shard = shard
        buffer.append(batch[start:])
    if buffered_bytes:
        yield from _find_repeated_windows(pa.concat_batches(buffer), length)


def _find_repeated_windows(
    segments: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows, plus representative windows for segments of skewed shards."""
    text = b"".join(segments["piece"].to_pylist())
    sizes = pc.binary_length(segments["piece"]).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    repeated_mask, representative_mask = np.zeros((2, len(text)), bool)
    for suffixes, matches_previous in SuffixSorter(text, length).buckets(
        concat_ranges(offsets, sizes - length + 1)
    ):
        repeated_mask[suffixes[matches_previous | np.roll(matches_previous, -1)]] = True
        representative_mask[
            np.minimum.reduceat(suffixes, np.flatnonzero(~matches_previous))
        ] = True
    representative_mask &= np.repeat(np.asarray(segments["crowded"]), sizes)

    for is_repeated, is_representative in ((True, False), (True, True), (False, True)):
        starts, ends = find_true_runs(
            (repeated_mask == is_repeated) & (representative_mask == is_representative)
        )
        segment_indices = np.searchsorted(offsets, starts, "right") - 1
        representatives = [
            text[a : b + length - 1] if is_representative else None
            for a, b in zip(starts, ends)
        ]
        yield pa.record_batch(
            {
                "key": segments["key"].take(segment_indices),
                "start": (
                    starts + (segments["start"].to_numpy() - offsets)[segment_indices]
                ).astype(np.int32),
                "windows": (ends - starts).astype(np.int32),
                "repeated": np.full(len(segment_indices), is_repeated),
                "witness": pa.array(representatives, pa.binary()),
            }
        )


def _resolve_skewed_shards(shard_results: DataFrame, length: int) -> DataFrame:
    """Return all repeated windows, including duplicates across the splits of a skewed shard."""
    window = F.substring("witness", F.col("offset") + 1, length)
    representatives = (
        shard_results.filter(F.col("witness").isNotNull())
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .withColumn("digest", F.substring(F.unhex(F.sha2(window, 256)), 1, 16))
    )
    duplicate_digests = representatives.groupBy("digest").count().filter("count > 1")
    cross_split_matches = representatives.filter(~F.col("repeated")).join(
        duplicate_digests, "digest", "semi"
    )
    cross_split_matches = cross_split_matches.select(
        "key", F.col("start") + F.col("offset"), F.lit(1)
    )
    return (
        shard_results.filter("repeated")
        .select("key", "start", "windows")
        .union(cross_split_matches)
    )


def _merge_spans(repeated_runs: DataFrame, length: int) -> DataFrame:
    """Merge each document's repeated windows into maximal byte ranges."""
    over_prefix = "OVER (PARTITION BY key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    intervals = repeated_runs.withColumn(
        "end", F.col("start") + F.col("windows") + length - 1
    ).distinct()
    spans = (
        intervals.withColumn(
            "after_gap", F.expr(f"start > max(end) {over_prefix} 1 PRECEDING)")
        )
        .withColumn("span", F.expr(f"count_if(after_gap) {over_prefix} CURRENT ROW)"))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    merged = F.sort_array(F.collect_list(F.struct("start", "end")))
    return spans.groupBy("key").agg(merged.alias("spans"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(offset for span in text_spans for offset in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    rows = (
        remove_from_text(text.as_py(), text_spans.as_py())
        for text, text_spans in zip(texts, spans)
    )
    return pa.array(rows, pa.binary(), size=len(texts))
