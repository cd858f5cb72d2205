"""Join per-key aggregates back to rows with skewed join keys.

A window or a plain join would send all rows for a hot key to one task. Adaptive query execution
(AQE) does not split the skewed partition when the other side of the join is an aggregate.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloupe.session import get_shuffle_partitions
from priceloupe.storage import WorkFolder, create_table_folder, write_and_reopen

BROADCAST_LIMIT_SETTING = "spark.priceloupe.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_SLICES_PER_PARTITION = 4

# Disable compression and dictionary encoding so that file size reflects the actual data size.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v1",
}


class Lookup:
    """A flat, materialized lookup table with one row per key and a size-based join strategy.

    Uses a broadcast join if the uncompressed size is within
    ``spark.priceloupe.broadcastLimitBytes``, and :func:`salted_join` otherwise.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], work_dir: WorkFolder | None = None
    ):
        spark = table.sparkSession
        broadcast_limit = int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
        )
        table_dir = create_table_folder(spark, work_dir)
        self.keys = list(keys)
        self.table = write_and_reopen(table, table_dir, **_UNCOMPRESSED_PARQUET_OPTIONS)
        self.is_small = table_dir.size() <= broadcast_limit

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` (left side) to the lookup table. Null keys never match."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)

    def narrowed_to(
        self, df: DataFrame, work_dir: WorkFolder | None = None
    ) -> "Lookup":
        """Filter a large lookup to the keys in ``df``, or return a small lookup unchanged.

        This avoids shuffling the large table when the keys are few enough to broadcast.
        """
        if self.is_small:
            return self
        key_lookup = Lookup(df.select(*self.keys).distinct(), self.keys, work_dir)
        return Lookup(key_lookup.join(self.table, "semi"), self.keys, work_dir)


def left_join_all(df: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Left join each lookup to ``df``, which must contain all of the join keys.

    Hot keys are detected on the original input. Recounting them after each join would make the
    query plan grow exponentially with the number of salted joins.
    """
    joined_df = df
    for lookup in lookups:
        if lookup.is_small:
            joined_df = lookup.join(joined_df, "left")
        else:
            joined_df = salted_join(
                joined_df, lookup.table, lookup.keys, "left", count_in=df
            )
    return joined_df


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` to reduce skew.

    A first pass counts rows per key. Each hot key is split into salt buckets sized at a fraction
    of an average partition, and its ``table`` row is replicated for each bucket. The salt is a
    hash of the row, so it is deterministic across task retries. Identical rows get the same salt,
    so aggregate them first or keep their ids. Pass ``count_in`` to count keys on a cheaper
    DataFrame with the same keys as ``df``.
    """
    total_buckets = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    key_counts_df = (count_in or df).groupBy(key_hash.alias("_key")).count()
    key_share = F.col("count") / key_counts_df.select(F.sum("count")).scalar()
    bucket_counts_df = key_counts_df.select(
        "_key", F.ceil(key_share * total_buckets).alias("_slices")
    )
    # Safe to broadcast: fewer than `total_buckets` keys can need more than one bucket.
    hot_keys_df = F.broadcast(bucket_counts_df.filter(F.col("_slices") > 1))

    def with_bucket_count(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_key", key_hash).join(hot_keys_df, "_key", "left")

    row_salt = F.coalesce(F.pmod(F.xxhash64(*df.columns), F.col("_slices")), F.lit(0))
    all_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(F.col("_slices") - 1, F.lit(0)))
    )
    left_df = with_bucket_count(df).select(*df.columns, row_salt.alias("_slice"))
    right_df = with_bucket_count(table).select(
        *table.columns, all_salts.alias("_slice")
    )
    return left_df.join(right_df, [*keys, "_slice"], how).drop("_slice")
