"""Revenue by category: with all categories below, and with every subtotal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.operators.reports import customer_addresses, line_revenue
from tessera.session import fresh_dir
from tessera.sources.tables import write_table


def descendants(links: DataFrame) -> DataFrame:
    """All pairs ``(above, below)`` that links lead to, in one step or many.

    Each round joins the paths found so far with each other, so their length doubles.  Paths
    are distinct, so circles end too; their members are below each other and themselves.
    """
    spark = links.sparkSession
    paths = write_table(links.select("above", "below").distinct(), fresh_dir(spark, "descendants"))
    known, count = -1, paths.count()
    while count > known:
        longer = paths.join(paths.select(F.col("above").alias("below"), F.col("below").alias("end")), "below").select("above", F.col("end").alias("below"))
        paths = write_table(paths.unionByName(longer).distinct(), fresh_dir(spark, "descendants"))
        known, count = count, paths.count()
    return paths


def _revenue(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,8)")


def category_totals(products: DataFrame, details: DataFrame) -> DataFrame:
    """Every category with its own revenue and that of all categories at or below it.

    A category is below each parent that one of its products names.  Lines count once by
    ``detail_id``, and once in a total however many ways lead up to it.  Revenue is summed by
    category before it meets the tree, so the tree is joined with one row for each category.
    """
    lines = details.dropDuplicates(["detail_id"]).select("product_id", line_revenue().alias("revenue"))
    sold = lines.groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    filed = products.select("product_id", "category_id", "category_name").join(sold, "product_id", "left")
    own = filed.where("category_id is not null").groupBy("category_id").agg(F.min("category_name").alias("category_name"), _revenue("revenue").alias("own_revenue"))
    links = products.where("parent_category_id is not null").select(F.col("parent_category_id").alias("above"), F.col("category_id").alias("below"))
    own = write_table(
        own.join(links.select(F.col("above").alias("category_id")).distinct(), "category_id", "full")
        .select("category_id", "category_name", F.coalesce("own_revenue", F.lit(0)).cast("decimal(38,8)").alias("own_revenue")),
        fresh_dir(products.sparkSession, "categories"),
    )
    itself = own.select(F.col("category_id").alias("above"), F.col("category_id").alias("below"))
    below = descendants(links.where("category_id is not null")).unionByName(itself).distinct()
    totals = below.join(own.select(F.col("category_id").alias("below"), "own_revenue"), "below").groupBy("above").agg(_revenue("own_revenue").alias("total_revenue"))
    return own.join(totals.withColumnRenamed("above", "category_id"), "category_id")


def sales_cube(headers: DataFrame, details: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue by category, shipping city and order month, with all subtotals.

    ``by_category``, ``by_city`` and ``by_month`` tell a row that covers all values from one
    whose value is null.  Every line counts once, also without a known product, order or
    address.  Lines are summed to one row for each combination first, and only those rows
    enter the eight groupings.
    """
    lines = details.dropDuplicates(["detail_id"]).select("order_id", "product_id", line_revenue().alias("revenue"))
    cities = customer_addresses(shoppers).groupBy("address_id").agg(F.min("city").alias("city"))
    orders = headers.select("order_id", "order_date", "ship_to_address_id").dropDuplicates(["order_id"])
    orders = orders.join(cities, F.expr("ship_to_address_id = address_id"), "left").select("order_id", "city", F.to_date(F.date_trunc("month", "order_date")).alias("month"))
    lines = lines.join(orders, "order_id", "left").join(products.select("product_id", "category_id"), "product_id", "left")
    cells = lines.groupBy("category_id", "city", "month").agg(F.sum("revenue").alias("revenue"))
    split = {f"by_{name}": F.grouping(column) == 0 for name, column in (("category", "category_id"), ("city", "city"), ("month", "month"))}
    found = cells.cube("category_id", "city", "month").agg(_revenue("revenue").alias("revenue"), *[c.alias(name) for name, c in split.items()])
    return found.select(*split, "category_id", "city", "month", "revenue")
