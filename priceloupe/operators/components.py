"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the lowest hash within two hops. Stars and
cliques collapse in one iteration, and any other graph is expected to lose a constant fraction of
its nodes, so even a long chain converges in a logarithmic number of iterations. The graph shrinks
with each iteration until no edges remain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloupe.operators.lookup import Lookup
from priceloupe.storage import WorkFolder, materialize


def connected_components(edges_df: DataFrame, work_dir: WorkFolder) -> Lookup:
    """Map every ``node`` linked to another by a ``source``-``target`` edge to a ``component``.

    Node ids are 64-bit integers. Each component is labeled deterministically with one of its node
    ids. The result and all intermediate graphs are materialized in ``work_dir``.
    """
    graph_df = materialize(_normalize_edges(edges_df), work_dir)
    merge_lookups: list[Lookup] = []
    while not merge_lookups or not graph_df.isEmpty():
        merge_lookups.append(_choose_merges(graph_df, len(merge_lookups), work_dir))
        graph_df = materialize(_contract(graph_df, merge_lookups[-1]), work_dir)

    component_lookup = merge_lookups.pop()
    for merge_lookup in reversed(merge_lookups):
        component_lookup = Lookup(
            _relabel_nodes(merge_lookup.table, "component", component_lookup),
            ["node"],
            work_dir,
        )
    return component_lookup


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    """Order each edge's endpoints, drop self-loops and deduplicate."""
    endpoints = ("source", "target")
    ordered_df = edges_df.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    )
    return ordered_df.filter("source != target").distinct()


def _choose_merges(graph_df: DataFrame, iteration: int, work_dir: WorkFolder) -> Lookup:
    def select_min_hash(candidates_df: DataFrame) -> Lookup:
        min_hash_node = F.min_by("offer", F.xxhash64(F.lit(iteration), "offer")).alias(
            "component"
        )
        return Lookup(
            candidates_df.groupBy("node").agg(min_hash_node), ["node"], work_dir
        )

    endpoints = F.array("source", "target")
    neighbors_df = graph_df.withColumn("node", F.explode(endpoints)).select(
        "node", F.explode(endpoints).alias("offer")
    )
    return select_min_hash(
        _relabel_nodes(neighbors_df, "offer", select_min_hash(neighbors_df))
    )


def _contract(graph_df: DataFrame, merge_lookup: Lookup) -> DataFrame:
    return _normalize_edges(
        _relabel_nodes(
            _relabel_nodes(graph_df, "source", merge_lookup), "target", merge_lookup
        )
    )


def _relabel_nodes(pairs_df: DataFrame, column: str, merge_lookup: Lookup) -> DataFrame:
    """Map ``column`` of a two-column DataFrame to component ids, keeping unmatched nodes as is."""
    (other_column,) = (name for name in pairs_df.columns if name != column)
    joined_df = merge_lookup.join(
        pairs_df.select(other_column, column).toDF("other", "node"), "left"
    )
    return joined_df.select("other", F.coalesce("component", "node")).toDF(
        other_column, column
    )
