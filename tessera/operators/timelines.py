"""Questions about what held at a moment: values as of a time, and overlapping spans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from tessera.operators.changelog import changes_with_commit


def stock_at_orders(products: DataFrame, log: DataFrame, headers: DataFrame, details: DataFrame) -> DataFrame:
    """Each order line with ``stock_qty``, its product's committed stock at the order's time.

    Of the changes committed by then, that with the highest ``seq`` decides, even if another
    was committed later.  A product that is deleted or unknown then has null.  Repeated orders
    and lines count once.

    Changes and orders of a product are put in one order of time and the highest ``seq`` is
    carried along, so nothing is joined by range.  Each day of a product is a group of its own:
    one row for each day carries the state over, so a best-selling product does not end up in
    a single task.
    """
    changes = changes_with_commit(log, "product_id", "qty")
    changes = changes.where("committed_at is not null").select(F.col("_key").alias("product_id"), F.col("committed_at").alias("at"), F.struct("seq", F.col("_value").alias("qty")).alias("state"))
    first = F.struct(F.lit(-(2**63)).alias("seq"), F.col("stock_qty").alias("qty")).alias("state")
    base = products.select("product_id", F.lit("0001-01-01").cast("timestamp_ntz").alias("at"), first)
    orders = headers.select("order_id", "order_date").dropDuplicates(["order_id"])
    lines = details.select("detail_id", "order_id", "product_id").dropDuplicates(["detail_id"]).join(orders, "order_id")
    changes = base.unionByName(changes).withColumn("day", F.to_date("at"))
    asked = lines.select("product_id", F.col("order_date").alias("at"), "detail_id", "order_id").withColumn("day", F.to_date("at"))

    days = changes.groupBy("product_id", "day").agg(F.max("state").alias("state"))
    days = days.unionByName(asked.select("product_id", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("product_id", "day").agg(F.max("state").alias("state"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("product_id", "day", F.col("day").cast("timestamp_ntz").alias("at"), F.max("state").over(earlier).alias("state"))

    rows = carried.unionByName(changes).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("product_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("stock_qty", F.max("state").over(so_far)["qty"]).where("detail_id is not null")
    return rows.select("detail_id", "order_id", "product_id", F.col("at").alias("order_date"), "stock_qty")


def double_lendings(loans: DataFrame, returns: DataFrame, until: dt.date) -> DataFrame:
    """Copies that two or more loans had out on one day before ``until``: the first such day,
    the number of such days and the most loans at once.

    A loan is out from its date up to the day before its earliest return, or for good.  Each
    loan adds one on its first day and takes it away on its return; the running sum over a
    copy's days is the number of loans that have it.  Changes of one day are summed first, so a
    copy has at most one row for each day however many loans it has.
    """
    ends = returns.groupBy("loan_id").agg(F.min("returned_on").alias("end"))
    spans = loans.select("loan_id", "copy.copy_id", F.col("loan_date").alias("start")).dropDuplicates(["loan_id"]).where("copy_id is not null")
    spans = spans.join(ends, "loan_id", "left").withColumn("end", F.least("end", F.lit(until))).where("start < end")  # least skips nulls
    turns = spans.selectExpr("copy_id", "stack(2, start, 1, end, -1) as (day, change)")
    turns = turns.groupBy("copy_id", "day").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("copy_id").orderBy("day")
    held = turns.select("copy_id", "day", F.sum("change").over(order).alias("held"), F.lead("day").over(order).alias("next"))
    return held.where("held >= 2").groupBy("copy_id").agg(
        F.min("day").alias("first_day"), F.sum(F.datediff("next", "day")).cast("bigint").alias("days_double"), F.max("held").alias("most_loans")
    )
