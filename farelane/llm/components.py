"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b) but the roots, where root is the smallest id reachable.

    Every round hangs each id's larger neighbours, then its smaller ones, on the
    smallest id it knows. Only minima are aggregated, so an id with very many
    links never has them in one place. Ends when a round changes nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u")
        edges = stored(moved.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least.select("u", F.col("m").alias("v"))).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        before = now
