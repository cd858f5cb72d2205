"""Detect documents that contain benchmark test items, even when passages are reordered.

A *seed* is an n-gram of ``min_match`` words. Documents and items are joined on shared seeds, and
pairs with enough of them are aligned by greedy string tiling (:mod:`priceloupe.llm.tiling`). A
document is contaminated if the tiles cover enough of an item.

Raw text is never shuffled. A bitmap filter of the benchmark's seeds (at most 16 MB) prunes each
document during the scan to the spans that could contain a tile.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceloupe.llm.support.batches import sorted_distinct, text_udf
from priceloupe.llm.support.hashing import ngram_hashes, word_hashes
from priceloupe.llm.support.steps import (
    row_key,
    prepare_for_skew_join,
    stored_steps,
    unique_column_name,
    encode_utf8,
    with_struct_fields,
)
from priceloupe.llm.tiling import greedy_tiles
from priceloupe.storage import materialize

# A word is an alphanumeric sequence or a single CJK character, as those scripts do not use spaces.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = regex.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")

_BITS_PER_SEED = 1024
_MAX_FILTER_BITS = 1 << 27
_TILE_TYPE = pa.struct(
    {"item_start": pa.int32(), "text_start": pa.int32(), "length": pa.int32()}
)


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find (document, benchmark item) pairs whose coverage is at least ``min_coverage``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Returns the document's id and ``key``,
    ``item_id``, ``coverage`` (the fraction of the item's words covered by tiles) and ``tiles``,
    with positions given as word offsets. Matching ignores case and punctuation.

    Null or empty texts and items shorter than ``min_match`` words never match. Null ids are
    allowed, rows are deduplicated on id and text, and other columns are ignored. The result is
    empty if either input is empty.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("min_match starts at 1, and min_coverage must lie in (0, 1]")
    with stored_steps(documents.sparkSession, "overlaps") as work_dir:
        items = materialize(_prepare_benchmark_items(benchmark, min_match), work_dir)
        spans_udf = text_udf(
            partial(
                _extract_candidate_spans,
                seed_filter=_build_seed_filter(items),
                min_match=min_match,
            ),
            "words array<long>, places array<int>, seeds array<long>",
        )
        texts = documents.select(row_key(id_column, text_column), text_column).toDF(
            "key", "text"
        )
        spans = (
            with_struct_fields(texts, spans_udf(encode_utf8("text")))
            .drop("text")
            .filter("size(seeds) > 0")
        )
        spans = materialize(spans.dropDuplicates(["key"]), work_dir)

        pairs = _find_candidate_pairs(spans, items, min_match, min_coverage)
        pairs = pairs.join(spans.drop("seeds"), "key").join(items.drop("seeds"), "item")
        tiles = _make_tiling_udf(min_match)("item_words", "words", "places")
        covered_words = F.aggregate(
            "tiles.length", F.lit(0), lambda acc, length: acc + length
        )
        overlaps = with_struct_fields(pairs, F.struct(tiles.alias("tiles"))).select(
            F.col("key.id").alias(id_column),
            "key",
            F.col("item.id").alias("item_id"),
            (covered_words / F.size("item_words")).alias("coverage"),
            "tiles",
        )
        return materialize(overlaps.filter(F.col("coverage") >= min_coverage))


def flag_contaminated(
    documents: DataFrame,
    overlaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag, sorted ``item_ids`` and maximum ``coverage``.

    ``overlaps`` is the output of :func:`find_benchmark_overlaps`. Clean documents have coverage 0.
    """
    matches = overlaps.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
    )
    keys = documents.select(row_key(id_column, text_column).alias("key"))
    return keys.join(matches, "key", "left").select(
        F.col("key.id").alias(id_column),
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    documents: DataFrame,
    overlaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows matched by :func:`find_benchmark_overlaps`, preserving all columns."""
    key_column = unique_column_name(documents, "key")
    contaminated_keys = overlaps.select(F.col("key").alias(key_column))
    return documents.join(
        contaminated_keys, row_key(id_column, text_column) == F.col(key_column), "anti"
    )


def _words(text: bytes) -> np.ndarray:
    return word_hashes(_WORD_PATTERN.findall(text.decode(errors="replace").casefold()))


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def hash_item(text: bytes) -> tuple:
        words = _words(text)
        return words.view(np.int64), ngram_hashes(words, min_match).view(np.int64)

    hashes = text_udf(hash_item, "item_words array<long>, seeds array<long>")(
        encode_utf8("text")
    )
    items = benchmark.select(
        row_key("item_id", "text").alias("item"), "text"
    ).distinct()
    return with_struct_fields(items, hashes).drop("text").filter("size(seeds) > 0")


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the seeds. False positives only cost extra work."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    num_bits = min(
        1 << (_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), _MAX_FILTER_BITS
    )
    block_index = F.shiftright(F.col("seed").bitwiseAND(num_bits - 1), 6).alias("cell")
    blocks = seeds.groupBy(block_index).agg(
        F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits")
    )
    blocks = blocks.toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap


def _extract_candidate_spans(
    text: bytes, seed_filter: np.ndarray, min_match: int
) -> tuple:
    """Return the words covered by seeds that pass the filter, their positions, and those seeds."""
    words = _words(text)
    seeds = ngram_hashes(words, min_match).view(np.int64)
    hits = np.flatnonzero(
        seed_filter[seeds >> 6 & (len(seed_filter) - 1)] >> (seeds & 63) & 1
    )
    positions = sorted_distinct((hits[:, None] + np.arange(min_match)).ravel())
    return (
        words[positions].view(np.int64),
        positions.astype(np.int32),
        sorted_distinct(seeds[hits]),
    )


def _find_candidate_pairs(
    spans: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Find pairs that share enough seeds to possibly reach ``min_coverage``.

    Each seed covers at most ``min_match`` words. A boilerplate phrase common to thousands of items
    would join all of them to every document containing it. To limit this fan-out, repeated
    benchmark seeds are assumed to match and excluded from the join, as long as they cannot reach
    the coverage threshold on their own.
    """
    min_seeds = F.ceil(F.floor(F.size("item_words") * min_coverage) / min_match)
    seeds = items.select(
        "item", min_seeds.alias("needed"), F.posexplode("seeds").alias("at", "seed")
    )
    seeds = seeds.join(
        prepare_for_skew_join(seeds.groupBy("seed").agg(F.count("*").alias("uses"))),
        "seed",
    )
    item_window = Window.partitionBy("item")
    rank = F.row_number().over(item_window.orderBy(F.desc("uses"), "at"))
    seed_index = (
        seeds.withColumn("granted", (F.col("uses") > 1) & (rank < F.col("needed")))
        .withColumn("needed", F.col("needed") - F.count_if("granted").over(item_window))
        .filter(~F.col("granted"))
    )
    shared_seeds = spans.select("key", F.explode("seeds").alias("seed")).join(
        seed_index, "seed"
    )
    match_counts = shared_seeds.groupBy("key", "item", "needed").count()
    return match_counts.filter("count >= needed").select("key", "item")


def _make_tiling_udf(min_match: int):
    def tile_pair(
        item_words: np.ndarray, doc_words: np.ndarray, positions: np.ndarray
    ) -> list[tuple]:
        # Insert a sentinel that matches no word hash, so tiles cannot cross gaps between spans.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        doc_words, positions = np.insert(doc_words, gaps, 0), np.insert(
            positions, gaps, -1
        )
        tiles = greedy_tiles(
            item_words.view(np.uint64), doc_words.view(np.uint64), min_match
        )
        return [
            (item_start, positions[offset], length)
            for item_start, offset, length in tiles
        ]

    def tile_batch(
        item_words: pa.Array, doc_words: pa.Array, positions: pa.Array
    ) -> pa.Array:
        rows = (
            [value.values.to_numpy() for value in row]
            for row in zip(item_words, doc_words, positions)
        )
        return pa.array([tile_pair(*row) for row in rows], pa.list_(_TILE_TYPE))

    return F.arrow_udf(
        tile_batch, "array<struct<item_start int, text_start int, length int>>"
    )
