"""Products that are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tessera.session import fresh_dir
from tessera.sources.tables import write_table

#: An order with more distinct products is not spelt out as pairs.
LARGE_ORDER = 2000
#: Pairs that one task counts, in memory.
PAIRS_PER_TASK = 2_000_000


def _from_large_orders(members: DataFrame, top: int) -> DataFrame:
    """For each product in large orders, candidates ``(product_id, companion_id)`` that include
    its best companions by those orders alone.

    Products that stand in the same large orders are alike but for their ids, so ``top + 1``
    of each such kind are enough, and kinds are compared instead of products.
    """
    kinds = members.select(F.xxhash64("large").alias("kind"), "large", "product_id")
    lowest = F.row_number().over(Window.partitionBy("kind").orderBy("product_id"))
    chosen = kinds.withColumn("place", lowest).where(F.col("place") <= top + 1).drop("place")
    orders = kinds.select("kind", "large").distinct().select("kind", "large", F.explode("large").alias("order"))
    near = orders.alias("x").join(orders.alias("y"), "order").select(
        F.col("x.kind").alias("own"), F.col("y.kind").alias("kind"), F.size(F.array_intersect("x.large", "y.large")).alias("shared")
    )
    near = near.distinct().join(chosen, "kind")
    best = F.row_number().over(Window.partitionBy("own").orderBy(F.desc("shared"), "product_id"))
    near = near.withColumn("place", best).where(F.col("place") <= top + 1).select(F.col("own").alias("kind"), F.col("product_id").alias("companion_id"))
    return kinds.select("kind", "product_id").join(near, "kind").where("product_id != companion_id").select("product_id", "companion_id")


def bought_together(
    lines: DataFrame, top: int = 5, large_order: int = LARGE_ORDER, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """For each product the ``top`` others that most orders hold with it: ``rank``,
    ``companion_id``, ``common_orders`` and ``share`` of the product's own orders.

    An order counts once for a pair, however often it lists the two; the smaller companion id
    comes first on a tie.  Pairs are counted inside orders.  That would not end for an order
    with a large part of the catalogue, so orders of more than ``large_order`` products only
    add to the counts of pairs that can matter, which gives the same result.

    Orders take far less room than their pairs, so the pairs are counted first and spread over
    as many tasks as they need: a task's memory does not grow with the number of orders.
    """
    folder = fresh_dir(lines.sparkSession, "baskets")
    listed = lines.where("order_id is not null and product_id is not null")
    listed = write_table(listed.select("order_id", "product_id").distinct(), f"{folder}/listed")
    sizes = write_table(listed.groupBy("order_id").agg(F.count("*").alias("n")), f"{folder}/sizes")
    large = write_table(sizes.where(F.col("n") > large_order).select("order_id"), f"{folder}/large")
    total = sizes.where(F.col("n") <= large_order).agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0] or 0
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, total // pairs_per_task + 1)
    members = listed.join(large, "order_id", "left_semi").groupBy("product_id").agg(F.array_sort(F.collect_list("order_id")).alias("large"))
    members = write_table(members, f"{folder}/members")

    usual = listed.join(large, "order_id", "left_anti").repartition(tasks, "order_id")
    pairs = usual.alias("x").join(usual.alias("y"), F.expr("x.order_id = y.order_id and x.product_id != y.product_id"))
    pairs = pairs.select("x.product_id", F.col("y.product_id").alias("companion_id"), F.lit(1).alias("orders"))
    rest = _from_large_orders(members, top).withColumn("orders", F.lit(0))
    pairs = pairs.unionByName(rest).repartition(tasks, "product_id", "companion_id")
    pairs = pairs.groupBy("product_id", "companion_id").agg(F.sum("orders").alias("orders"))
    own = members.select("product_id", F.col("large").alias("own_large"))
    others = members.select(F.col("product_id").alias("companion_id"), "large")
    both = F.coalesce(F.size(F.array_intersect("own_large", "large")), F.lit(0))  # null without large orders
    pairs = pairs.join(own, "product_id", "left").join(others, "companion_id", "left").withColumn(
        "common_orders", F.col("orders") + F.greatest(both, F.lit(0))
    )
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("common_orders"), "companion_id"))
    best = pairs.withColumn("rank", rank).where(F.col("rank") <= top)
    orders = listed.groupBy("product_id").agg(F.count("*").alias("all"))
    share = F.col("common_orders") / F.col("all")
    return best.join(orders, "product_id").select("product_id", "rank", "companion_id", "common_orders", share.alias("share"))
