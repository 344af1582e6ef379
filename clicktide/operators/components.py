"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.joins import with_group_totals
from clicktide.storage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the minimum node in it."""
    stars = contract_to_stars(edges)
    return stars.union(stars.select("low", "low").distinct()).toDF("node", "component")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return materialized edges from each node to its component's minimum, without self-loops.

    Each edge points from a ``high`` node to a smaller ``low`` node. Large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) rewire the edges until
    each component is a star. The edge count never grows, and a long chain converges in a
    logarithmic number of steps.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric_edges = edges.union(edges.select("low", "high"))
    return (
        with_group_totals(
            symmetric_edges,
            ["low"],
            [F.min("high").alias("smallest")],
            spread_by="high",
        )
        .where(F.col("high") > F.col("low"))
        .select("high", F.least("smallest", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = with_group_totals(
        edges, ["high"], [F.min("low").alias("smallest")], spread_by="low"
    )
    return edges_with_min.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("end") == "high").alias("has_smaller"),
        )
        .where(F.col("has_smaller") & (F.col("degree") > 1))
        .isEmpty()
    )
