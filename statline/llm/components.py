"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.session import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (``a``, ``b``): ``node`` and ``root``, its smallest node.

    Each step points nodes at the smallest one they can see, so every component shrinks to a star
    in about as many steps as its diameter has bits. Only pairs of ids move, minima are formed by
    partial sums, and each step reads written tables, so adaptive execution splits the rows of a
    node with very many links and a lost executor costs no earlier step.
    """
    edges = write_table(_larger_first(links), "links")
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        seen = mark
        both = edges.union(edges.select("b", "a"))
        least = write_table(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        large = write_table(
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large_star"
        )
        least = write_table(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        rest = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = write_table(least.select("a", F.col("m").alias("b")).union(rest).distinct(), "small_star")


def _larger_first(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
