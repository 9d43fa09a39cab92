"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucher.session import work_root


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (a, b) with a > b."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    centre = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(centre, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
    return small.select("e.a", F.col("e.m").alias("b")).where("a > b").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, component) for every node that has an edge to another node.

    ``component`` is the smallest node reachable.  Alternating large-star and
    small-star steps pull every node towards its component's minimum; the
    number of steps grows with the logarithm of the longest chain, and the
    loop ends when a step changes nothing.  Minima are combined before the
    shuffle and no node's neighbours are ever gathered in one row.  Edges
    with a null end and self-loops are ignored.
    """
    work_root(edges.sparkSession)
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null and a != b")
    now = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        before, now = mark, _stars(now).checkpoint()
