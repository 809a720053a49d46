"""Connected components of a large graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of an edge table with two long columns.

    ``root`` is the smallest node of the component.  Each pass points every
    neighbour of a node at the smallest node in reach, first for larger and then
    for smaller neighbours, so long chains shrink to stars in a logarithmic number
    of passes.  Passes are written to shared storage, which cuts the lineage.  Rows
    with a null end and self-loops are ignored; no edges give no rows.
    """
    spark = edges.sparkSession
    u, v = edges.columns
    ends = (edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
            .where(F.col(u).isNotNull() & F.col(v).isNotNull() & (F.col(u) != F.col(v))))
    stars = materialize(ends.distinct(), spark, "components")
    state = _digest(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(lowest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u")
                 .select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
                 .select("e.u", F.col("e.m").alias("v")).where("u != v").distinct())
        stars = materialize(small, spark, "components")
        before, state = state, _digest(stars)
        if state == before:
            break
    roots = stars.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum, to see whether a pass changed anything."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return row[0], row[1]
