"""Approximate nearest neighbours by inner product, from one vantage-point tree per shard.

Vectors are dealt into shards and queries into blocks, both of bounded size and by hash, so equal
vectors or a dense cluster cannot overload a task. Each block searches each shard's tree, and the
shards' answers are merged per query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloupe.llm.vantage_tree import VantageTree
from priceloupe.storage import materialize

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "neighbour": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    relaxation: float = 1.5,
    shard_rows: int = 32_768,
    block_rows: int = 8_192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` vectors of largest inner product, other than the one with its own id.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the inner product in
    double precision. Ties go to the smaller id. With ``relaxation`` 1 the search is exact; more
    prunes more, at some loss of recall (see :func:`recall`). Choose smaller shards and blocks for
    very wide vectors.

    Rows with a null id, and vectors that are null, empty, zero or hold a null or non-finite
    component, take no part. An id that occurs several times counts once, with its greatest vector.
    Only vectors of the same length are compared. Other columns are ignored, and if either table is
    empty there are no rows.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation start at 1")
    queries, vectors = (
        _prepare_vectors(rows, id_column, vector_column) for rows in (queries, vectors)
    )
    blocks = queries.count() // block_rows + 1
    shards = vectors.count() // shard_rows + 1

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, relaxation)

    cell = ("width", "block", "shard")
    asking = queries.withColumns(
        {"block": _hash_partition_id(blocks), "shard": _explode_partition_ids(shards)}
    )
    answering = vectors.withColumns(
        {"block": _explode_partition_ids(blocks), "shard": _hash_partition_id(shards)}
    )
    cells = asking.groupBy(*cell).cogroup(answering.groupBy(*cell))
    found = cells.applyInArrow(search, "query_id long, neighbour long, score double")

    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour")
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).filter(
        F.col("rank") <= k
    )
    return ranked.select(
        "query_id", "rank", F.col("neighbour").alias(id_column), "score"
    )


def recall(found: DataFrame, exact: DataFrame, id_column: str = "vec_id") -> float:
    """The share of the exact neighbours that a relaxed search found; 1 if there are none."""
    pair = ["query_id", id_column]
    hits = exact.select(*pair).join(
        found.select(*pair, F.lit(1).alias("hit")), pair, "left"
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _prepare_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """The ``id``, ``vector`` and ``width`` of the rows that take part, stored to be counted."""

    def is_faulty(component: Column) -> Column:
        # NaN counts as larger than infinity.
        return component.isNull() | (F.abs(component) >= float("inf"))

    named = rows.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    sound = ~F.exists("vector", is_faulty) & F.exists(
        "vector", lambda component: component != 0
    )
    distinct = named.filter(F.col("id").isNotNull() & sound).groupBy("id")
    distinct = distinct.agg(F.max("vector").alias("vector"))
    return materialize(distinct).withColumn("width", F.size("vector"))


def _hash_partition_id(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def _explode_partition_ids(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, relaxation: float
) -> pa.Table:
    if not (len(block) and len(shard)):
        return _MATCH_SCHEMA.empty_table()
    (query_ids, queries), (ids, vectors) = _as_matrix(block), _as_matrix(shard)
    # One more than asked for, as one of them may be the query itself.
    rows, scores = VantageTree(vectors).search(queries, k + 1, relaxation)
    found = np.nonzero((rows >= 0) & (ids[rows] != query_ids[:, None]))
    return pa.table(
        [query_ids[found[0]], ids[rows[found]], scores[found]], schema=_MATCH_SCHEMA
    )


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.select(["id", "vector"]).sort_by("id")
    components = np.asarray(table["vector"].combine_chunks().flatten(), np.float64)
    return table["id"].to_numpy(), components.reshape(len(table), -1)
