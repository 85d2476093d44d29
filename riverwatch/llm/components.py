"""Connected components of a graph of any size, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverwatch.llm.frames import keep


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a vertex to the smallest vertex around it."""
    around = edges.union(edges.select("b", "a"))
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    return (around.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them. Edges lead from the larger vertex."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least).distinct())


def components(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex can reach: (vertex, component), for every vertex with a link to another.

    `edges` has two columns of the same type that can be ordered; direction, repeats and self-links don't matter, and
    links with a null end are none. The steps only ever group by vertex with map-side minima and join; each round
    writes its edges to the shared checkpoint folder, and the rounds end when a round leaves the edges as they were.
    """
    a, b = edges.columns
    edges = keep(edges.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state, edges = new, keep(_small_star(_large_star(edges)))
