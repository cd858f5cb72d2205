"""Remove boilerplate lines that appear on many distinct sites.

A line repeated a million times on one site may be real content, while a line shared by many sites
is typically a cookie notice or a share button. Distinct sites per line are estimated with
HyperLogLog sketches. These are merged map-side, so even the most frequent line shuffles at most one
sketch per task. Only lines whose estimate is too close to the threshold are counted exactly.

Everything here runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloupe.llm.support.steps import (
    left_join_lookup,
    row_key,
    materialise_lookup,
    stored_steps,
    with_struct_fields,
)
from priceloupe.storage import WorkFolder, materialize

_STANDARD_ERROR_MARGIN = 6
_SHINGLE_WORDS = 5


def remove_boilerplate_lines(
    documents: DataFrame,
    min_sites: int = 10,
    sketch_bits: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    spare_copies: bool = False,
) -> DataFrame:
    """Remove every occurrence of lines that appear on at least ``min_sites`` distinct sites.

    Returns all rows with the cleaned text, plus ``n_lines`` and ``n_lines_removed``, which
    overwrite existing columns of those names. Other columns are preserved. Lines are split on line
    feeds and trimmed before comparison. Blank lines are never removed. Each sketch has
    ``2**sketch_bits`` registers; with fewer registers, more lines need an exact count.

    Set ``spare_copies`` to preserve articles syndicated across many sites. Two texts count as
    versions of one document if they are identical or each shares at least half its five-word
    shingles with the other. A line must then also appear in ``min_sites`` distinct documents to be
    removed, and is kept in a document whose versions make up most of the distinct texts containing it.

    Null text stays null and has no lines; empty text has one blank line. Rows with a null site do
    not contribute to site counts but are still cleaned. Null ids and duplicate rows get no special
    handling, and empty input produces empty output.
    """
    key = row_key(id_column, text_column)
    lines = F.split(text_column, "\n")
    site_hash = F.when(F.col(site_column).isNotNull(), F.xxhash64(site_column))
    trimmed = F.btrim("line", F.lit(" \t\r\f\v"))
    occurrences = (
        documents.select(
            key.alias("key"), site_hash.alias("site"), lines.alias("lines")
        )
        .select("key", "site", F.posexplode("lines").alias("number", "line"))
        .filter(trimmed != "")
        .withColumn("line", F.xxhash64(trimmed))
    )
    with stored_steps(documents.sparkSession, "lines") as work_dir:
        occurrences = materialize(occurrences, work_dir)
        boilerplate = materialize(
            find_cross_site_lines(occurrences, min_sites, sketch_bits, work_dir),
            work_dir,
        )
        to_remove = occurrences.join(boilerplate, "line", "semi")
        if spare_copies:
            texts = documents.select(key.alias("key"), F.col(text_column).alias("text"))
            with_canonical = _with_canonical_hash(
                materialize(to_remove, work_dir), texts, work_dir
            )
            to_remove = _filter_by_document_frequency(
                materialize(with_canonical, work_dir), min_sites, work_dir
            )
        removals = to_remove.groupBy("key").agg(
            F.collect_set("number").alias("numbers")
        )
        removals = materialise_lookup(removals)

    joined, indices_column = left_join_lookup(documents, key, removals)
    is_unchanged = F.col(indices_column).isNull()
    text = F.when(is_unchanged, F.col(text_column)).otherwise(
        _remove_lines(lines, F.col(indices_column))
    )
    result = F.struct(
        text.alias(text_column),
        F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size(indices_column), F.lit(0)).alias("n_lines_removed"),
    )
    return with_struct_fields(joined, result).drop(indices_column)


def find_cross_site_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int, work_dir: WorkFolder
) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct ``site`` values."""
    error_margin = 1 + min_sites * _STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(
        2**sketch_bits
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    approx_counts = occurrences.groupBy("line").agg(estimate.alias("sites"))
    approx_counts = materialize(
        approx_counts.filter(F.col("sites") >= min_sites - error_margin), work_dir
    )

    is_above_margin = F.col("sites") > min_sites + error_margin
    exact_counts = (
        occurrences.join(approx_counts.filter(~is_above_margin), "line", "semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return approx_counts.filter(is_above_margin).union(exact_counts).select("line")


def _with_canonical_hash(
    occurrences: DataFrame, texts: DataFrame, work_dir: WorkFolder
) -> DataFrame:
    """Add ``original``, the text hash of the canonical version of each occurrence's document.

    A document is compared only with the most frequent text containing each of its lines, which
    avoids an all-pairs comparison within each group.
    """
    text_ranks = occurrences.groupBy("line", "key.text_hash").agg(
        F.struct((-F.count("*")).alias("rarity"), F.min("key").alias("key")).alias(
            "rank"
        )
    )
    most_frequent = materialize(
        text_ranks.groupBy("line").agg(F.min("rank")["key"].alias("other")), work_dir
    )
    candidates = occurrences.join(most_frequent, "line")
    candidates = materialise_lookup(
        candidates.groupBy("key").agg(F.collect_set("other").alias("others"))
    )

    shingles = _shingle_hashes(F.col("text")).alias("shingles")
    candidate_docs = texts.join(
        most_frequent.select(F.col("other").alias("key")), "key", "semi"
    )
    candidate_docs = materialise_lookup(
        candidate_docs.dropDuplicates(["key"]).select("key", shingles)
    )
    pairs = texts.join(candidates, "key").select("key", "others", shingles)
    pairs = pairs.select("key", "shingles", F.explode("others").alias("other"))
    pairs, other_shingles = left_join_lookup(pairs, F.col("other"), candidate_docs)

    sizes = F.size("shingles"), F.size(other_shingles)
    min_overlap = F.greatest(*sizes) / 2
    is_match = (F.least(*sizes) >= min_overlap) & (
        F.size(F.array_intersect("shingles", other_shingles)) >= min_overlap
    )
    matches = (
        pairs.filter(is_match)
        .groupBy("key")
        .agg(F.min("other.text_hash").alias("original"))
    )
    joined, hash_column = left_join_lookup(
        occurrences, F.col("key"), materialise_lookup(matches)
    )
    return joined.withColumn("original", F.coalesce(hash_column, "key.text_hash")).drop(
        hash_column
    )


def _filter_by_document_frequency(
    occurrences: DataFrame, min_documents: int, work_dir: WorkFolder
) -> DataFrame:
    """Return occurrences of lines found in at least ``min_documents`` canonical documents.

    Excludes occurrences in a line's ``owner``: the canonical document, if any, that accounts for
    more than half of the distinct texts containing the line.
    """
    version_count = F.count_distinct("key.text_hash").alias("versions")
    owner = F.when(
        2 * F.max("versions") > F.sum("versions"), F.max_by("original", "versions")
    )
    frequent_lines = (
        occurrences.groupBy("line", "original")
        .agg(version_count)
        .groupBy("line")
        .agg(F.count("*").alias("documents"), owner.alias("owner"))
        .filter(F.col("documents") >= min_documents)
    )
    joined = occurrences.join(materialize(frequent_lines, work_dir), "line")
    return joined.filter(~F.col("original").eqNullSafe(F.col("owner")))


def _shingle_hashes(text: Column) -> Column:
    """Return distinct hashes of lowercase word shingles. Text shorter than a shingle yields one."""

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )

    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    return F.array_distinct(F.transform(F.array(words), hash_shingles)[0])


def _remove_lines(lines: Column, indices: Column) -> Column:
    """Drop the lines at ``indices`` and rejoin the rest, in time linear in the text length."""

    def join_remaining(parts: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(parts) - 1), indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: parts[index]), "\n"
        )

    # Bind the array to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(lines), join_remaining)[0]
