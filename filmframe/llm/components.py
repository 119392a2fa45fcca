"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from filmframe.operators.joins import lookup
from filmframe.sources.tables import materialize_table


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another node with the minimum node in its component, as ``root``.

    ``links`` is a two-column edge list. The number of iterations is logarithmic in the component
    size, and a node's neighbours are only aggregated to their minimum, never collected into a list.
    """
    oriented_edges = links.select(
        greatest(*links.columns).alias("high"), least(*links.columns).alias("low")
    )
    edges = materialize_table(oriented_edges.filter("high != low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize_table(_small_star(_large_star(edges)), "edges")
    members = edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("root")
    )
    return members.distinct()


def _with_min_neighbour(
    edges: DataFrame, endpoint: str, other_endpoint: str
) -> DataFrame:
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", endpoint)
    )
    return lookup(edges, min_neighbours, [endpoint], other_endpoint)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return _with_min_neighbour(edges, "low", "high").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    new_edges = _with_min_neighbour(edges, "high", "low").select(
        new_high.alias("high"), col("lowest").alias("low")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()
