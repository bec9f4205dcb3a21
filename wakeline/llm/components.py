"""Distributed connected components.

Implements the large-star and small-star steps from Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). Neither step increases the edge count, and the number of iterations is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.stages import checkpoint, salted_left_join


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return a (``node``, ``root``) row for every non-root id, where ``root`` is the smallest id in its component."""
    id_cols = id_pairs.columns
    edges = id_pairs.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges = _checkpoint_edges(edges)
    steps = [_large_star, _small_star]
    while not _is_star_forest(edges):
        edges = _checkpoint_edges(steps[0](edges))
        steps.reverse()
    return edges


def _checkpoint_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.filter(F.col("node") != F.col("root")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("degree")
    )
    return (
        degrees.filter((F.col("is_larger") == 1) & (F.col("degree") > 1)).count() == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest id in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return salted_left_join(edges, min_neighbours, "root").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest id in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return salted_left_join(edges, min_neighbours, "node").select(
        new_node.alias("node"), F.col("smallest").alias("root")
    )
