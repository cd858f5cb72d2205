"""Two strategies for ranking rows in random order without a global sort.

Both are deterministic given the data and a seed. Unlike ``rand()`` they do not depend on how the
input is partitioned, so a retried task assigns the same ranks.
"""

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloupe.functions.numbers import floor_div
from priceloupe.operators.fence import with_pushdown_barrier
from priceloupe.operators.lookup import Lookup
from priceloupe.session import get_shuffle_partitions
from priceloupe.storage import WorkFolder, materialize

DEFAULT_SEED = 42

# Rows are ranked within buckets: enough to fill all partitions evenly, and few enough for a table
# with one row per bucket to be broadcast.
_BUCKETS_PER_PARTITION = 32
_MAX_BUCKETS = 2**20

# Number of leading hexadecimal digits of a digest that determine its bucket.
_BUCKET_DIGITS = 8

# Each pass rotates grid rows and then columns. Two already give a pseudo-random permutation.
_MIXING_PASSES = 3


def rank_by_digest(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a 1-based ``shuffle_rank``, ordered by the MD5 digest of ``<seed>:<key>``.

    The order depends on the unique keys, not on the storage layout. Digests are bucketed into
    equal ranges, and rows are numbered within their bucket. A pass over the keys counts the rows
    per bucket, and the cumulative count gives each bucket's offset.
    """
    n_buckets = min(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_BUCKETS
    )
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    digest_prefix = F.conv(F.substring("_digest", 1, _BUCKET_DIGITS), 16, 10).cast(
        "long"
    )
    bucket = F.zeroifnull(floor_div(digest_prefix * n_buckets, 16**_BUCKET_DIGITS))
    bucketed_df = df.withColumn("_digest", digest).withColumn("_bucket", bucket)
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_bucket").orderBy("_digest", key)
    )
    return (
        bucketed_df.withColumn("_within", rank_in_bucket)
        .join(F.broadcast(_compute_row_offsets(bucketed_df, "_bucket")), "_bucket")
        .select(
            *df.columns, (F.col("_before") + F.col("_within")).alias("shuffle_rank")
        )
    )


def rank_by_permutation(
    df: DataFrame, seed: int = DEFAULT_SEED, work_folder: WorkFolder | None = None
) -> tuple[DataFrame, int]:
    """Return the rows with a 1-based ``shuffle_rank``, along with the row count.

    This needs no key and no shuffle, but the input must be backed by Parquet files: anything other
    than a whole table is materialized first. Each row's file offset and row index give it a global
    position, which is randomly permuted: positions are laid out on a square grid, whose rows and
    columns are rotated in turn by hashed amounts. That is a Feistel network, except that the last
    grid row may be partial, so that it permutes exactly as many positions as there are input rows.
    """
    table = df if _is_whole_parquet_table(df) else materialize(df, work_folder)
    file_hash = F.xxhash64("_metadata.file_path").alias("_file")
    indexed_df = table.select(
        "*", file_hash, F.col("_metadata.row_index").alias("_row")
    )
    file_offsets = Lookup(
        _compute_row_offsets(indexed_df, "_file"), ["_file"], work_folder
    )
    row_count = file_offsets.table.agg(F.zeroifnull(F.sum("_count"))).first()[0]
    position = F.col("_before") + F.col("_row")
    width = math.isqrt(row_count) + 1
    full_rows, remainder = divmod(row_count, width)
    row, column = F.col("_line"), F.col("_column")
    row_length = F.when(row < full_rows, width).otherwise(remainder)
    column_height = F.when(column < remainder, full_rows + 1).otherwise(full_rows)

    grid = file_offsets.join(indexed_df)
    grid = grid.withColumns(
        {"_line": floor_div(position, width), "_column": position % width}
    )
    for pass_index in range(_MIXING_PASSES):
        salt = F.lit(f"{seed}:{pass_index}")
        grid = grid.withColumn(
            "_column", _rotate(column, F.xxhash64(salt, row), row_length)
        )
        grid = grid.withColumn(
            "_line", _rotate(row, F.xxhash64(column, salt), column_height)
        )
    ranked_df = grid.select(
        *table.columns, (row * width + column + 1).alias("shuffle_rank")
    )
    return with_pushdown_barrier(ranked_df, "shuffle_rank"), row_count


def _is_whole_parquet_table(df: DataFrame) -> bool:
    """Check for a full Parquet scan; only then do row indexes have no gaps or duplicates."""
    is_scan = df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    try:
        return (
            is_scan and "row_index" in df.select("_metadata").schema[0].dataType.names
        )
    except AnalysisException:
        return False


def _rotate(index: Column, shift: Column, length: Column) -> Column:
    return (index + F.pmod(shift, length)) % length


def _compute_row_offsets(df: DataFrame, group_key: str) -> DataFrame:
    """Compute each bucket's or file's starting row offset, sorting only the aggregated counts."""
    offset = F.sum("_count").over(Window.orderBy(group_key)) - F.col("_count")
    return (
        df.groupBy(group_key)
        .agg(F.count("*").alias("_count"))
        .withColumn("_before", offset)
    )
