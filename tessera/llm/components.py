"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.session import fresh_dir
from tessera.sources.tables import write_table


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one root at most, and no root on another node."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("on"), F.lit(False).alias("root"))
    ends = ends.unionByName(links.select(F.col("b").alias("node"), F.lit(None).alias("on"), F.lit(True).alias("root")))
    nodes = ends.groupBy("node").agg(F.min("on").alias("low"), F.max("on").alias("high"), F.max("root").alias("root"))
    return nodes.agg(F.count_if(F.expr("low < high or low is not null and root"))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by
    its smallest node.

    Each pass hangs every node's larger neighbours, then its smaller ones, on the
    smallest node it knows, which halves the distance to the root at least.  Only
    ``min`` is taken per node, so a node with very many links costs one row for each
    task.  Every pass is written to the shared folder, which keeps plans short and
    survives lost executors.  Links with a null end are ignored; no links give no rows.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
        links = write_table(hung, fresh_dir(spark, "components"))
        if _are_stars(links):
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
