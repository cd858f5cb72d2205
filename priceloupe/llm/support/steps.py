"""Spark helpers for multi-step operators that materialize intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloupe.operators.chunking import sample_exactly
from priceloupe.operators.lookup import Lookup
from priceloupe.session import overridden
from priceloupe.storage import WorkFolder

_STEP_SETTINGS = {
    # Each step writes a table to shared storage, after which its shuffle files are not needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Python workers process 1 MB at a time; larger batches only use more off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def stored_steps(spark: SparkSession, purpose: str) -> Iterator[WorkFolder]:
    """Apply the step settings and yield a shared folder for intermediate tables, deleted on exit."""
    with WorkFolder(spark, purpose) as work_folder, overridden(spark, _STEP_SETTINGS):
        yield work_folder


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so a join on its grouping keys can split the other side's hot keys.

    Spark optimizes a skewed join only if both sides come directly from a shuffle. Without the hint,
    it would reuse the aggregate's partitioning.
    """
    return aggregated_df.hint("rebalance")


def encode_utf8(text: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key that identifies a row even if its id is null or shared by several texts."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name.

    Passing the struct through a generator (``explode``) prevents Spark from re-evaluating it for
    each field or filter that uses it.
    """
    temp_column = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_column, F.explode(F.array(struct_column)))
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def materialise_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a table with one row per ``key``, adding a broadcast hint if it is small enough.

    The size is measured because the planner uses compressed file size, a poor proxy for memory use.
    """
    lookup = Lookup(lookup_df, ["key"])
    return F.broadcast(lookup.table) if lookup.is_small else lookup.table


def left_join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a two-column key/value table; return the result and the value column's name."""
    key_column = unique_column_name(df, "key")
    value_column = unique_column_name(df, "value")
    joined_df = df.join(
        lookup_df.toDF(key_column, value_column), join_key == F.col(key_column), "left"
    )
    return joined_df.drop(key_column), value_column


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` training rows by content hash, independent of row order."""
    hash_column = unique_column_name(df, "draw")
    return sample_exactly(
        df.withColumn(hash_column, F.xxhash64(*df.columns)), max_rows, hash_column
    ).drop(hash_column)
