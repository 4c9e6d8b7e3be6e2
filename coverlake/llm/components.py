"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm.corpus import store
from coverlake.session import register_module_by_value

register_module_by_value(__name__)


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``input_edges_df`` has two id columns, in either order. Each step computes a per-node minimum,
    which is partially aggregated before the shuffle, and joins two materialized tables so that
    Spark can split skewed keys. No component is ever collected in one place.
    """
    edges_df = store(_orient_edges(input_edges_df))
    while not _is_star_forest(edges_df):
        edges_df = store(_orient_edges(_large_star(edges_df)))
        edges_df = store(_orient_edges(_small_star(edges_df)))
    return edges_df


def local_connected_components(
    edges: Iterable[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return one edge from each non-root node to its component's smallest id, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [(node, find_root(node)) for node in list(parents) if parents[node] != node]


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.toDF("one", "other").filter("one != other")
    return endpoints_df.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    ).distinct()


def _min_neighbors(edges_df: DataFrame) -> DataFrame:
    return store(edges_df.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    min_neighbors_df = _min_neighbors(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(min_neighbors_df, "root", "left").select(
        "node", F.coalesce("smallest", "root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges_df.join(_min_neighbors(edges_df), "node").select(
        source_node, "smallest"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.filter("points = 1 AND edges > 1").isEmpty()
