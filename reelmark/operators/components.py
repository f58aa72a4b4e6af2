"""Connected components of an arbitrary graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.operators.joins import lookup_join
from reelmark.sources.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map nodes to the ``root`` of their component, its smallest node.

    ``raw_edges`` has two id columns. Roots and isolated nodes are omitted from the result.

    Large-star and small-star steps (Kiveris et al., 2014) rewire the graph until every component
    is a star. The number of edges never grows, and a chain takes logarithmically many steps.
    """
    edges = _materialize_edges(
        raw_edges.select(F.greatest(*raw_edges.columns), F.least(*raw_edges.columns))
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def assign_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the component's ``group_id`` and ``group_size`` to a column of distinct ``nodes``."""
    (key,) = nodes.columns
    roots = connected_components(edges).toDF(key, "root")
    grouped = nodes.join(roots, key, "left").select(
        key, F.coalesce("root", key).alias("group_id")
    )
    grouped = materialize(grouped, "groups")
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(grouped, sizes, "group_id").select(key, "group_id", "group_size")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    rewired = lookup_join(
        edges, _get_min_neighbours(edges).toDF("low", "least"), "low", "left"
    )
    return _materialize_edges(rewired.select("high", F.coalesce("least", "low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired = lookup_join(edges, _get_min_neighbours(edges), "high")
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _materialize_edges(rewired.select(source_node, "least"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    violates_star = (F.count("*") > 1) & F.bool_or(F.col("end") == "high")
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    renamed = edges.toDF("high", "low")
    return materialize(
        renamed.filter(F.col("high") != F.col("low")).distinct(), "edges"
    )
