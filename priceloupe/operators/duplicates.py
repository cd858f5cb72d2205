"""Detect exact duplicates, reposts, redelivered rows and brand spelling variants.

Rows are compared by fingerprint to avoid shuffling long titles. Groups are aggregated and joined
back through a lookup, which avoids comparing members pairwise or collecting them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloupe.functions.text import fingerprint, is_blank, spelling_key
from priceloupe.operators.components import connected_components
from priceloupe.operators.lookup import Lookup
from priceloupe.schema import LISTING_COLUMNS, TEXT_COLUMNS
from priceloupe.storage import WorkFolder, materialize

# A repost may differ in one of these columns; all other text columns must match.
_REPOST_VARIABLE_COLUMNS = ("name", "price")


def sighting_fingerprint() -> Column:
    """Return a fingerprint that identifies a sighting regardless of which chunk delivered it."""
    return fingerprint("seen_at", *LISTING_COLUMNS)


def find_exact_duplicates(listings: DataFrame) -> DataFrame:
    """Return listings with identical text columns, with each group's lowest id and size."""
    fingerprints_df = materialize(
        listings.select(
            "id", "brand", "price", fingerprint(*TEXT_COLUMNS).alias("offer")
        )
    )
    groups_df = fingerprints_df.groupBy("offer").agg(
        F.min("id").alias("kept_id"), F.count("*").alias("group_size")
    )
    return (
        Lookup(groups_df.filter(F.col("group_size") > 1), ["offer"])
        .join(fingerprints_df)
        .select("id", "kept_id", "group_size", "brand", "price")
    )


def cluster_reposts(listings: DataFrame) -> DataFrame:
    """Return each listing's repost ``cluster_id`` (the lowest member id) and ``cluster_size``.

    Two listings with a brand and a reference are linked if they differ only in title or only in
    price. To avoid generating all pairs, each listing links to up to two hubs: the lowest matching
    id with the same title, and the lowest with the same price. Only listings that connect two
    different hubs become edges in the connected components search.
    """
    with WorkFolder(listings.sparkSession, "reposts") as work_dir:
        links_df = materialize(_build_repost_links(listings), work_dir)
        link_groups_df = links_df.groupBy("link").agg(
            F.min("id").alias("hub"), F.count("*").alias("members")
        )
        hub_lookup = Lookup(
            link_groups_df.filter(F.col("members") > 1).drop("members"),
            ["link"],
            work_dir,
        )
        endpoints = [F.min("hub").alias("source"), F.max("hub").alias("target")]
        edges_df = materialize(
            hub_lookup.join(links_df).groupBy("id").agg(*endpoints), work_dir
        )
        members_df = materialize(
            connected_components(edges_df, work_dir)
            .join(edges_df.select("id", F.col("source").alias("node")), "left")
            .select("id", F.coalesce("component", "node").alias("component"))
        )
    clusters_df = members_df.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    reposts_df = Lookup(clusters_df, ["component"]).join(members_df)
    return listings.join(reposts_df, "id", "left").select(
        "id",
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def drop_reposts(listings: DataFrame) -> DataFrame:
    """Deduplicate raw listings, keeping the lowest id in each repost cluster."""
    reposts_df = cluster_reposts(listings).filter(F.col("id") != F.col("cluster_id"))
    return listings.join(reposts_df, "id", "left_anti")


def compute_chunk_overlap(feed: DataFrame) -> DataFrame:
    """Count each chunk's new rows, internal duplicates and duplicates from earlier chunks.

    A sighting is attributed to the chunk that delivered it first. ``source_chunk_count`` is the
    number of other chunks whose sightings a chunk redelivers.
    """
    deliveries_df = materialize(
        feed.groupBy(sighting_fingerprint().alias("sighting"), "chunk_id").agg(
            F.count("*").alias("copies"), F.min("arrived_at").alias("arrived_at")
        )
    )
    origins_df = deliveries_df.groupBy("sighting").agg(
        F.min_by("chunk_id", F.struct("arrived_at", "chunk_id")).alias("origin"),
        F.count("*").alias("chunks"),
    )
    redelivery_lookup = Lookup(
        origins_df.filter(F.col("chunks") > 1).drop("chunks"), ["sighting"]
    )
    copy_count = F.col("copies")
    source_chunk_id = F.nullif(F.col("origin"), F.col("chunk_id"))
    is_first_delivery = source_chunk_id.isNull()
    return (
        redelivery_lookup.join(deliveries_df, "left")
        .groupBy("chunk_id")
        .agg(
            F.sum(copy_count).alias("row_count"),
            F.count_if(is_first_delivery).alias("new_count"),
            F.sum(F.when(is_first_delivery, copy_count - 1).otherwise(0)).alias(
                "inner_repeat_count"
            ),
            F.sum(F.when(is_first_delivery, 0).otherwise(copy_count)).alias(
                "overlap_count"
            ),
            F.count_distinct(source_chunk_id).alias("source_chunk_count"),
        )
    )


def build_canonical_brand_map(listings: DataFrame) -> DataFrame:
    """Map each brand to its most frequent spelling, ignoring case, whitespace and Unicode form.

    Ties are broken by ascending code point order. After the initial count, all steps operate on
    distinct spellings rather than listings.
    """
    name_window = Window.partitionBy("name_key")
    frequency_window = name_window.orderBy(F.desc("listing_count"), "brand")
    spellings_df = listings.groupBy("brand").agg(F.count("*").alias("listing_count"))
    return spellings_df.withColumn("name_key", spelling_key(F.col("brand"))).select(
        "brand",
        F.first("brand").over(frequency_window).alias("canonical_brand"),
        "listing_count",
        F.sum("listing_count").over(name_window).alias("merged_count"),
    )


def normalize_brands(listings: DataFrame, brand_map_df: DataFrame) -> DataFrame:
    """Apply the spellings from :func:`build_canonical_brand_map` to cleaned listings."""
    brand_lookup = Lookup(brand_map_df.select("brand", "canonical_brand"), ["brand"])
    normalized_brand = F.coalesce("canonical_brand", "brand")
    return (
        brand_lookup.join(listings, "left")
        .withColumn("brand", normalized_brand)
        .select(*listings.columns)
    )


def _build_repost_links(listings: DataFrame) -> DataFrame:
    """Build up to two ``link`` keys per listing. Listings sharing one are reposts of each other."""
    watch_fingerprint = fingerprint(
        *(name for name in TEXT_COLUMNS if name not in _REPOST_VARIABLE_COLUMNS)
    )
    return (
        listings.filter(~is_blank(F.col("brand")) & ~is_blank(F.col("ref")))
        .select(
            "id", F.hex(watch_fingerprint).alias("watch"), *_REPOST_VARIABLE_COLUMNS
        )
        .unpivot(
            ["id", "watch"], list(_REPOST_VARIABLE_COLUMNS), "kept_column", "kept_text"
        )
        .filter(~is_blank(F.col("kept_text")))
        .select("id", fingerprint("watch", "kept_column", "kept_text").alias("link"))
    )
