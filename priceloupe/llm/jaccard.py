"""Group near-duplicate documents using an exact Jaccard self-join on word shingles.

Prefix filtering relies on the fact that, under any global ordering of shingles, sufficiently
similar sets overlap in their first few elements (their *prefixes*). The join uses several orderings
(Rong et al., 2013). The first, by ascending frequency, is indexed to generate candidates, and a
candidate is verified on its full sets only if its prefixes also overlap under every other ordering.
Pairs that are similar but below the threshold pass every prefix filter; parity bitmaps (Sandes et
al., 2020) prune most of those.

Large groups are never expanded into all their pairs. Documents with identical sets collapse into
one node. Nodes that share a *hot* (high-frequency) prefix shingle are first compared only with a
representative hub node, and then only with nodes to which they are not yet connected.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from priceloupe.llm.support.batches import sorted_distinct, text_udf
from priceloupe.llm.support.counters import count_buckets
from priceloupe.llm.support.hashing import HASH_MULTIPLIER, ngram_hashes, word_hashes
from priceloupe.llm.support.steps import (
    row_key,
    prepare_for_skew_join,
    stored_steps,
    unique_column_name,
    encode_utf8,
)
from priceloupe.operators.components import connected_components
from priceloupe.storage import WorkFolder, materialize

_HOT_SHINGLE_THRESHOLD = 8
_MEMBERS_PER_SLICE = 1024
_SHORT_BITMAP_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and candidate filtering.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A document's shingle set holds
    the 64-bit hashes of its distinct n-grams of ``shingle_words`` words; a shorter text is a single
    shingle. ``orders`` is the number of global orderings, and shingle frequencies across the corpus
    are estimated with ``2**counter_bits`` counters. These two settings affect performance but never
    the result; larger corpora benefit from more counters.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    counter_bits: int = 22

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.orders < 1:
            raise ValueError(
                "threshold must lie in (0, 1]; shingle_words and orders start at 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text."""
        words = word_hashes(text.lower().split())
        return sorted_distinct(ngram_hashes(words, min(self.shingle_words, len(words))))

    def cells(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's counter bucket. Different shingles may share a bucket."""
        return (shingles >> (64 - self.counter_bits)).view(np.int64)


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the minimum id in its component).

    Other columns are ignored. A null text or one without words has no shingles and never matches.
    Duplicate rows are treated as separate copies, and each gets an output row. Rows with null ids
    are matched normally but ignored when choosing the group id. Empty input gives an empty result.
    """
    return _assign_groups(documents, similarity, id_column, text_column).select(
        F.col("key.id").alias(id_column),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the minimum id is kept, with nulls ordered last. Texts without words are only
    dropped if they duplicate both the id and the text of another row.
    """
    groups = _assign_groups(documents, similarity, id_column, text_column)
    key_column = unique_column_name(documents, "key")
    canonical_keys = groups.filter(F.col("key") == F.col("leader")).select(
        F.col("key").alias(key_column)
    )
    keyed_docs = documents.withColumn(key_column, row_key(id_column, text_column))
    return (
        keyed_docs.join(canonical_keys, key_column, "semi")
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def _assign_groups(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader`` (its group's canonical key)."""
    key = row_key(id_column, text_column).alias("key")
    texts = documents.select(key, encode_utf8(text_column).alias("text"))
    with stored_steps(documents.sparkSession, "jaccard") as work_dir:
        profiles = materialize(_profiles(texts, similarity), work_dir)
        nodes = (
            profiles.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("row").alias("node"))
        )
        nodes = materialize(nodes, work_dir)
        distinct_profiles = profiles.withColumnRenamed("row", "node").join(
            nodes, "node", "semi"
        )
        components = _SimilaritySelfJoin(
            texts, distinct_profiles, similarity, work_dir
        ).components()

        group = F.coalesce("component", "node", "row").alias("group")
        members = profiles.join(
            nodes.join(components, "node", "left"), "digest", "left"
        )
        members = materialize(members.select("key", "size", group), work_dir)
        min_key = F.min(F.struct(F.col("key.id").isNull(), "key"))["key"]
        canonical_keys = members.groupBy("group").agg(min_key.alias("leader"))
        result = members.join(materialize(canonical_keys, work_dir), "group")
        return materialize(
            result.select("key", F.col("size").alias("n_shingles"), "leader")
        )


def _profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign row ids and compute each shingle set's size, digest, bitmap and prefixes."""
    counts = count_buckets(
        texts.select("text"),
        lambda text: similarity.cells(similarity.shingles(text)),
        2**similarity.counter_bits,
    )
    fingerprint_udf = text_udf(
        partial(
            _fingerprint_text,
            similarity=similarity,
            ratio=similarity.ratio,
            counts=counts,
        ),
        "size long, digest binary, prefix array<long>,"
        "signature struct<prefixes array<array<int>>, parity array<long>>",
    )
    fingerprints = texts.select("key", fingerprint_udf("text").alias("profile"))
    return fingerprints.select(
        "key", F.monotonically_increasing_id().alias("row"), "profile.*"
    )


def _fingerprint_text(
    text: bytes, similarity: SimilarityConfig, ratio: Fraction, counts: np.ndarray
) -> tuple:
    shingles = permuted = similarity.shingles(text)
    prefix_length = len(shingles) - math.ceil(ratio * len(shingles)) + 1
    # Break frequency ties by index in the sorted set, so the order is consistent across documents.
    sort_keys = counts[similarity.cells(shingles)].astype(np.int64) << 31 | np.arange(
        len(shingles)
    )
    prefix = shingles[np.sort(sort_keys)[:prefix_length] & (2**31 - 1)]
    secondary_prefixes = []
    for _ in range(1, similarity.orders):
        permuted = permuted * HASH_MULTIPLIER
        secondary_prefixes.append(np.sort(permuted)[:prefix_length].astype(np.int32))
    signature = secondary_prefixes, _parity_bitmap(shingles)
    return len(shingles), xxh3_128_digest(shingles), prefix.view(np.int64), signature


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap by flipping one bit per shingle, sized to a power of two above their count."""
    num_bits = max(1 << len(shingles).bit_length(), 64 * _SHORT_BITMAP_WORDS)
    flip_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)


def _fold_bitmap(bitmap: Column, width: Column) -> Column:
    """XOR-fold a parity bitmap into the equivalent bitmap of ``width`` 64-bit words."""

    def fold_word(start: Column) -> Column:
        indices = F.sequence(start, F.size(bitmap) - 1, width)
        return F.reduce(
            indices, F.lit(0).cast("long"), lambda acc, i: acc.bitwiseXOR(bitmap[i])
        )

    return F.transform(F.sequence(F.lit(0), width - 1), fold_word)


def _min_symmetric_difference(a: Column, b: Column) -> Column:
    """Return the bitmaps' Hamming distance, a lower bound on the symmetric difference size."""
    width = F.least(F.size(a), F.size(b))
    xor_words = F.zip_with(
        _fold_bitmap(a, width), _fold_bitmap(b, width), lambda x, y: x.bitwiseXOR(y)
    )
    return F.reduce(
        xor_words, F.lit(0).cast("long"), lambda acc, word: acc + F.bit_count(word)
    )


class _SimilaritySelfJoin:
    """Self-join of distinct shingle sets that finds enough edges to determine their components."""

    def __init__(
        self,
        texts: DataFrame,
        profiles: DataFrame,
        similarity: SimilarityConfig,
        work_dir: WorkFolder,
    ):
        self._texts, self._profiles = texts, profiles
        self._similarity = similarity
        self._work = work_dir

    def components(self) -> DataFrame:
        """Return the ``component`` of every ``node`` that has at least one edge."""
        postings = self._shared_postings()
        is_hot = F.col("holders") > _HOT_SHINGLE_THRESHOLD
        sparse_postings = postings.filter(~is_hot)
        hot_postings = postings.filter(is_hot)

        candidates = self._store(
            _sparse_pairs(sparse_postings)
            .union(self._hub_pairs(hot_postings))
            .distinct()
        )
        candidate_profiles = self._profiles.join(
            _distinct_nodes(candidates, hot_postings), "node", "semi"
        )
        signatures = self._store(
            candidate_profiles.select("node", "key", "size", "signature")
        )
        candidates = self._store(self._candidates(candidates, signatures))
        shingle_sets = self._whole_sets(
            signatures.join(_distinct_nodes(candidates, hot_postings), "node", "semi")
        )
        initial_components = connected_components(
            self._links(candidates, shingle_sets), self._work
        ).table

        labelled_postings = self._store(
            _with_component_and_bitmap(hot_postings, signatures, initial_components)
        )
        remaining_candidates = self._candidates(
            self._unconnected_pairs(labelled_postings).distinct(), signatures
        )
        new_edges = self._links(self._store(remaining_candidates), shingle_sets)
        known_edges = initial_components.select(
            F.col("node").alias("source"), F.col("component").alias("target")
        )
        return connected_components(known_edges.union(new_edges), self._work).table

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df, self._work)

    def _shared_postings(self) -> DataFrame:
        """Build an inverted index of the shingles shared by prefixes under the first ordering.

        ``reach`` is the maximum size of a set that the node can match, assuming this is the first
        shingle they have in common.
        """
        numerator, denominator = self._similarity.ratio.as_integer_ratio()
        exploded = F.posexplode("prefix").alias("place", "shingle")
        postings = self._profiles.select("node", "size", exploded)
        shingle_counts = postings.groupBy("shingle").agg(F.count("*").alias("holders"))
        max_match_size = F.expr(
            f"(size - place) * {numerator + denominator} div {numerator} - size"
        )
        shared_postings = postings.join(
            prepare_for_skew_join(shingle_counts.filter("holders > 1")), "shingle"
        )
        return self._store(shared_postings.withColumn("reach", max_match_size))

    def _hub_pairs(self, hot_postings: DataFrame) -> DataFrame:
        """Pair each hot shingle's nodes with its hub, the node whose prefix lists it earliest."""
        hub = F.min(F.struct("place", "node", "size", "reach")).alias("hub")
        hubs = self._store(
            hot_postings.groupBy("shingle").agg(hub).select("shingle", "hub.*")
        )
        return _pairs(
            hubs, hot_postings, ["shingle"], F.col("a.node") != F.col("b.node")
        )

    def _unconnected_pairs(self, postings: DataFrame) -> DataFrame:
        """Find cross-component pairs that pass the size and short bitmap filters.

        Postings are grouped by shingle, component and size. Each posting is first joined to one
        summary row per group. Only if the sizes are compatible is it joined to the group's members,
        which are salted into bounded slices. Pairs within a component are never generated.
        """
        group_keys = ["shingle", "component", "size"]
        # The smaller set of a matching pair always satisfies size <= reach.
        smaller_postings = postings.filter("size <= reach")
        num_slices = F.ceil(F.count("*") / _MEMBERS_PER_SLICE).alias("slices")
        groups = self._store(
            smaller_postings.groupBy(group_keys).agg(
                F.max("reach").alias("reach"), num_slices
            )
        )

        salted_key = F.array(*group_keys, F.pmod(F.xxhash64("node"), "slices"))
        members = smaller_postings.join(groups.drop("reach"), group_keys).withColumn(
            "slice", salted_key
        )
        probe_keys_sql = "transform(sequence(0, slices - 1), n -> array(shingle, c.component, c.size, n))"
        probes = (
            postings.alias("p")
            .join(groups.alias("c"), "shingle")
            .filter("p.component != c.component")
            .filter("c.size <= least(p.size, p.reach) AND p.size <= c.reach")
            .selectExpr(
                "node",
                "p.size",
                "p.reach",
                "bits",
                f"explode({probe_keys_sql}) AS slice",
            )
        )
        # Unroll the Hamming distance per word so that codegen compiles it into the join.
        hamming_terms = (
            f"bit_count(a.bits[{i}] ^ b.bits[{i}])" for i in range(_SHORT_BITMAP_WORDS)
        )
        passes_bitmap_filter = self._allows(
            F.expr(" + ".join(hamming_terms)).cast("long")
        )
        is_ordered = F.expr("a.size < b.size OR a.node < b.node")
        return _pairs(members, probes, ["slice"], is_ordered & passes_bitmap_filter)

    def _candidates(self, pairs: DataFrame, signatures: DataFrame) -> DataFrame:
        """Keep the pairs that pass all secondary prefix filters and the bitmap filter."""
        overlaps = F.zip_with(
            "a.signature.prefixes", "b.signature.prefixes", F.arrays_overlap
        )
        min_difference = _min_symmetric_difference(
            F.col("a.signature.parity"), F.col("b.signature.parity")
        )
        passes_filters = ~F.array_contains(overlaps, False) & self._allows(
            min_difference
        )
        return _filter_pairs(pairs, signatures, passes_filters)

    def _whole_sets(self, nodes: DataFrame) -> DataFrame:
        """Recompute these nodes' shingle sets; storing every set would double the corpus size."""
        similarity = self._similarity
        shingles_udf = text_udf(
            lambda text: similarity.shingles(text).view(np.int64), "array<long>"
        )
        texts = self._texts.join(nodes, "key").dropDuplicates(["key"])
        return self._store(
            texts.select("node", "size", shingles_udf("text").alias("set"))
        )

    def _links(self, candidates: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        difference = F.expr(
            "a.size + b.size - 2L * size(array_intersect(a.set, b.set))"
        )
        return _filter_pairs(candidates, shingle_sets, self._allows(difference))

    def _allows(self, difference: Column) -> Column:
        """Check whether two sets meet the threshold, given their symmetric difference size."""
        numerator, denominator = self._similarity.ratio.as_integer_ratio()
        return (denominator + numerator) * difference <= (
            denominator - numerator
        ) * F.expr("a.size + b.size")


def _pairs(a: DataFrame, b: DataFrame, keys: list[str], condition: Column) -> DataFrame:
    """Join postings on ``keys`` and return node pairs that pass the size filter and condition."""
    passes_size_filter = F.expr("a.size <= b.reach AND b.size <= a.reach")
    joined = (
        a.alias("a").join(b.alias("b"), keys).filter(passes_size_filter & condition)
    )
    endpoints = ("a.node", "b.node")
    return joined.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    )


def _sparse_pairs(postings: DataFrame) -> DataFrame:
    return _pairs(postings, postings, ["shingle"], F.col("a.node") < F.col("b.node"))


def _with_component_and_bitmap(
    postings: DataFrame, signatures: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each node's current ``component`` and fixed-width bitmap (``bits``) to the postings."""
    short_bitmap = _fold_bitmap(
        F.col("signature.parity"), F.lit(_SHORT_BITMAP_WORDS)
    ).alias("bits")
    component = F.coalesce("component", "node").alias("component")
    nodes = signatures.join(components, "node", "left").select(
        "node", component, short_bitmap
    )
    return postings.join(nodes, "node")


def _distinct_nodes(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    endpoints = pairs.select(F.explode(F.array("source", "target")).alias("node"))
    return endpoints.union(postings.select("node")).distinct()


def _filter_pairs(pairs: DataFrame, nodes: DataFrame, condition: Column) -> DataFrame:
    """Join both endpoints to ``nodes`` (aliased ``a`` and ``b``) and filter on ``condition``."""
    joined = pairs.join(nodes.alias("a"), F.expr("source = a.node"))
    joined = joined.join(nodes.alias("b"), F.expr("target = b.node"))
    return joined.filter(condition).select("source", "target")
