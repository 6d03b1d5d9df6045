"""Connected components, for grouping records that are transitively linked by shared values.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of edges never grows, and a path of length n
converges in about log2(n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, least, when

from tallyhouse.operators.skew import (
    HotKeys,
    skewed_keys_from_counts,
    get_skew_threshold,
    with_group_aggregates,
)
from tallyhouse.session import ScratchTable, materialize

_NO_HUBS = HotKeys(("node",))


def group_by_shared_values(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Group IDs that are transitively linked by shared values.

    Returns ``id_col`` and ``root``, the smallest ID in the group, for every ID in a group of at
    least two. Null values are ignored. Each ID is linked to the smallest ID with the same value,
    so a value that occurs n times produces n edges rather than n squared.
    """
    pairs = df.select(
        col(value_col).alias("node"), col(id_col).alias("neighbour")
    ).dropna()
    edges = _with_smallest_neighbour(materialize(pairs)).select("neighbour", "smallest")
    return connected_components(edges).withColumnRenamed("node", id_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's smallest node.

    Nodes that have only self-loops are excluded.
    """
    src, dst = edges.columns
    directed_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    table = ScratchTable(directed_edges.distinct())
    while True:
        directed_edges = table.rows
        symmetric_edges = directed_edges.union(
            directed_edges.select("neighbour", "node")
        )
        nodes = _compute_node_stats(symmetric_edges)
        degree = col("degree")
        # A node with a smaller neighbour and degree > 1 is neither a star's leaf nor its centre.
        unconverged = count_if(col("points_down") & (degree > 1))
        n_unconverged, total_degree, max_degree = nodes.agg(
            unconverged, F.sum(degree), F.max(degree)
        ).first()
        if n_unconverged == 0:
            break
        has_hubs = max_degree >= get_skew_threshold(edges.sparkSession, total_degree)
        hubs = (
            skewed_keys_from_counts(nodes, ["node"], degree) if has_hubs else _NO_HUBS
        )
        with table:
            table = ScratchTable(
                _small_star(_large_star(symmetric_edges, hubs), hubs).distinct()
            )
    leaves = directed_edges.select("node", col("neighbour").alias("root"))
    roots = leaves.select(col("root").alias("node"), "root").distinct()
    return leaves.unionByName(roots)


def _compute_node_stats(symmetric_edges: DataFrame) -> DataFrame:
    return symmetric_edges.groupBy("node").agg(
        count("*").alias("degree"),
        bool_or(col("neighbour") < col("node")).alias("points_down"),
    )


def _with_smallest_neighbour(
    edges: DataFrame, hubs: HotKeys | None = None
) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], {"smallest": F.min("neighbour")}, hubs
    )


def _large_star(symmetric_edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        _with_smallest_neighbour(symmetric_edges, hubs)
        .filter(col("neighbour") > col("node"))
        .select(
            col("neighbour").alias("node"), least("node", "smallest").alias("neighbour")
        )
    )


def _small_star(directed_edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    Large-star never increases a node's number of smaller neighbours, so ``hubs`` can be reused.
    """
    is_smallest = col("neighbour") == col("smallest")
    src = when(is_smallest, col("node")).otherwise(col("neighbour"))
    return _with_smallest_neighbour(directed_edges, hubs).select(
        src.alias("node"), col("smallest").alias("neighbour")
    )
