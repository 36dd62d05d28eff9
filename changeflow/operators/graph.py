"""Connected components of an edge table, by alternating star rounds.

Edges point from the larger to the smaller vertex. A round first moves every
vertex's larger neighbours to its smallest neighbour, then its smaller ones, until
each component is a star around its smallest vertex. The number of rounds grows
with the logarithm of the component size, not with the length of its chains.

Each round only takes minimums, which Spark combines before the shuffle, and joins
edges to one row per vertex, so a vertex with very many edges can be split over
tasks. Edges of each round are written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of the edges; the component is its smallest vertex.

    The first two columns of ``edges`` are the ends of undirected edges, of one
    orderable type. Edges with a null end are left out; a vertex linked to itself
    is kept as a component of its own unless other edges link it.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    ends = edges.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    ends.distinct().write.parquet(f"{folder}/given")
    given = spark.read.parquet(f"{folder}/given")

    def store(table: DataFrame, number: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{number}"
        table.distinct().write.parquet(path)
        stored = spark.read.parquet(path)
        state = stored.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        return stored, tuple(state)

    loops = given.where("hi = lo").select(F.col("hi").alias("vertex")).distinct()
    stars, state = store(given.where("hi > lo"), 0)
    number = 0
    while True:
        number += 1
        new, new_state = store(_small_star(_large_star(stars)), number)
        stars, unchanged, state = new, new_state == state, new_state
        if unchanged:
            break
    members = stars.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
    centres = stars.select(F.col("lo").alias("vertex")).unionByName(
        loops.join(stars.select(F.col("hi").alias("vertex")), "vertex", "left_anti")
    )
    return members.unionByName(centres.distinct().withColumn("component", F.col("vertex")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every vertex's larger neighbours to the smallest of the vertex and its neighbours."""
    smaller = edges.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("least"))
    linked = edges.join(smaller, "lo", "left")
    return linked.select("hi", F.coalesce("least", "lo").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("least").alias("lo")))
