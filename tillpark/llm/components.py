"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpark.llm.frames import stored


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _flipped(links: DataFrame) -> DataFrame:
    return links.select(F.col("b").alias("a"), F.col("a").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the least id that links lead to, for every id of `links` (columns a and b, any order).

    Every round hangs the larger neighbours of each node, then the smaller ones, on its least neighbour, until all
    hang on the least node of their component. Links stay distributed, and a node with many of them is only joined
    and aggregated, never gathered. The number of rounds grows with the logarithm of the longest path.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(_flipped(links))
        least = _least(both).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
        hung = both.join(least, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _least(hung).withColumnRenamed("a", "node")
        hung = hung.join(least, F.col("a") == F.col("node"))
        hung = hung.select("b", "least").where("b <> least").toDF("a", "b").unionByName(least.toDF("a", "b")).distinct()
        links = stored(hung, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), "b").distinct()).toDF("id", "component")
