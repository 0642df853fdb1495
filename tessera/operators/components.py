"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.core import materialize


def _towards_minimum(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: the neighbours of each node are linked to the smallest of them and itself."""
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    lowest = seen.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low")).withColumn("low", F.least("low", "at"))
    met = seen.join(lowest, seen["a"] == lowest["at"])
    if both_ways:
        return met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return met.select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(
        F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")).select("l.*").where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b: long); a component is named by its smallest node.

    Alternates star steps over all neighbours and over the smaller ones until
    nothing changes, which takes a number of rounds logarithmic in the size of
    the largest component. Each round is written to the shared folder.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = materialize(_towards_minimum(_towards_minimum(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
