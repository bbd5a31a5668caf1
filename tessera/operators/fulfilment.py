"""From raw orders to a clean sales table, and from committed stock to what can ship."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

#: Order states that take no stock: rejected and cancelled.
CLOSED_STATES = (4, 6)


def checked_lines(headers: DataFrame, details: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line once, with its order's customer and date, its product's category, its
    total and an ``outcome``: 'accepted', or 'rejected' with the first ``reason`` that applies.

    A line needs a known order, customer and product, and an order that was neither shipped nor
    due before it was placed.  A missing date, quantity, price or discount rejects nothing.
    """
    orders = headers.select("order_id", "customer_id", "order_date", "ship_date", "due_date").dropDuplicates(["order_id"])
    known = shoppers.select("customer_id").distinct().withColumn("known_customer", F.lit(True))
    orders = orders.join(known, "customer_id", "left").withColumn("known_order", F.lit(True))
    catalogue = products.select("product_id", "category_id").dropDuplicates(["product_id"]).withColumn("known_product", F.lit(True))
    lines = details.dropDuplicates(["detail_id"]).join(orders, "order_id", "left").join(catalogue, "product_id", "left")
    reason = (
        F.when(F.col("known_order").isNull(), "unknown_order")
        .when(F.col("known_customer").isNull(), "unknown_customer")
        .when(F.col("known_product").isNull(), "unknown_product")
        .when(F.col("ship_date") < F.col("order_date"), "ship_after_order")
        .when(F.col("due_date") < F.col("order_date"), "due_after_order")
    )
    total = F.expr("cast(cast(order_qty as decimal(10, 0)) * unit_price * (1 - unit_price_discount) as decimal(38, 8))")
    return lines.withColumn("reason", reason).select(
        "detail_id", "order_id", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"), "reason",
        "customer_id", "order_date", "product_id", "category_id", total.alias("line_total"),
    )


def allocate_stock(stock: DataFrame, headers: DataFrame, details: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Share ``stock`` (product_id, qty) out among the lines of orders that wait at ``as_of``,
    oldest order first: each line's quantity ``requested``, ``allocated`` and ``backordered``.

    A line gets what earlier lines of its product leave.  Their sum is taken in two steps,
    over the days before and within the day, so the lines of a best-selling product are
    spread over many tasks.
    """
    waits = F.expr("ship_date is null") | (F.col("ship_date") > F.lit(as_of).cast("timestamp_ntz"))
    open_orders = headers.dropDuplicates(["order_id"]).where(waits & ~F.coalesce(F.col("status").isin(*CLOSED_STATES), F.lit(False)))
    lines = details.select("detail_id", "order_id", "product_id", "order_qty").dropDuplicates(["detail_id"]).where("order_qty > 0")
    lines = lines.join(open_orders.select("order_id", "order_date"), "order_id").withColumn("day", F.to_date("order_date"))

    earlier_days = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy("product_id", "day").agg(F.sum("order_qty").alias("asked"))
    days = days.join(stock.select("product_id", F.greatest("qty", F.lit(0)).alias("stock")), "product_id", "left")
    left = F.coalesce("stock", F.lit(0)) - F.coalesce(F.sum("asked").over(earlier_days), F.lit(0))
    days = days.select(F.col("product_id").alias("of"), F.col("day").alias("on"), left.alias("left"))

    earlier_lines = Window.partitionBy("product_id", "day").orderBy("order_date", "order_id", "detail_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("order_qty").over(earlier_lines), F.lit(0))
    rows = lines.withColumn("before", before).join(days, F.expr("product_id <=> of and day <=> on"))
    given = F.greatest(F.lit(0), F.least("order_qty", F.col("left") - F.col("before"))).cast("int")
    return rows.select("detail_id", "order_id", "product_id", F.col("order_qty").alias("requested"), given.alias("allocated"), (F.col("order_qty") - given).alias("backordered"))
