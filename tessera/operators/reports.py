"""Sales reports over shoppers, order headers, order lines and products.

Customer addresses are an array inside each shopper row; they are exploded in place
(no shuffle) wherever a report needs them.  Joins are plain equi-joins that Spark
plans as shuffle or broadcast joins from runtime sizes (adaptive execution); no side
is forced into a broadcast unless its size is bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def line_discount_amount() -> Column:
    """``unit_price_discount * unit_price`` of an order line, exact (decimal(25,8))."""
    return F.col("unit_price_discount") * F.col("unit_price")


def line_discounts(shoppers: DataFrame, headers: DataFrame, details: DataFrame) -> DataFrame:
    """One row per distinct (customer_id, first_name, last_name, amount), amount being
    the discount of a line's unit price.

    Equal amounts of one customer collapse and quantity is ignored; a NULL price or
    discount gives a NULL amount, which is one value.  Lines whose order or customer
    is missing drop (inner joins), and repeated input rows change nothing.
    """
    orders = headers.select("order_id", "customer_id").distinct()
    amounts = (
        details.select("order_id", line_discount_amount().alias("amount"))
        .join(orders, "order_id")
        .select("customer_id", "amount")
        .distinct()
    )
    names = shoppers.select("customer_id", "first_name", "last_name")
    return amounts.join(names, "customer_id").select(
        "customer_id", "first_name", "last_name", "amount"
    )


def view_line_discounts(
    shoppers: DataFrame, headers: DataFrame, details: DataFrame, name: str = "line_discounts"
) -> DataFrame:
    """Register :func:`line_discounts` as the session view ``name`` and return it."""
    line_discounts(shoppers, headers, details).createOrReplaceTempView(name)
    return shoppers.sparkSession.table(name)


def discount_savings(shoppers: DataFrame, headers: DataFrame, details: DataFrame) -> DataFrame:
    """Money saved through line discounts, summed per (first_name, last_name).

    Each customer contributes its set of distinct line discount amounts; customers
    sharing both names merge into one row.  Names compare exactly as stored and NULL
    names form their own group.  The sum is exact and NULL when every amount is
    NULL.  Sorted by first_name, then last_name.
    """
    return (
        line_discounts(shoppers, headers, details)
        .groupBy("first_name", "last_name")
        .agg(F.sum("amount").cast("decimal(38,8)").alias("discount_sum"))
        .orderBy("first_name", "last_name")
    )


def join_customer_lines(shoppers: DataFrame, headers: DataFrame, details: DataFrame) -> DataFrame:
    """Customer, order header and order line joined into one row per combination of
    matching rows (bag semantics: repeated rows multiply)."""
    return (
        details.select("order_id", "detail_id", "product_id", "unit_price", "unit_price_discount")
        .join(headers.select("order_id", "customer_id"), "order_id")
        .join(shoppers.select("customer_id", "first_name", "last_name"), "customer_id")
        .select(
            "customer_id", "first_name", "last_name", "order_id", "detail_id",
            "product_id", "unit_price", "unit_price_discount",
        )
    )


def customer_addresses(shoppers: DataFrame) -> DataFrame:
    """One row per element of every shopper's ``addresses`` with the owning shopper's
    customer_id and sales_person.  Empty lists give no row; NULL element fields stay
    NULL."""
    return shoppers.select(
        "customer_id", "sales_person", F.explode("addresses").alias("a")
    ).select(
        F.col("a.address_id").alias("address_id"),
        F.col("a.city").alias("city"),
        "customer_id",
        "sales_person",
    )


def shipped_cities(headers: DataFrame, shoppers: DataFrame, status: int = 5) -> DataFrame:
    """Sorted distinct cities that orders with ``status`` shipped to.

    An order's city is that of every address element whose address_id equals its
    ship_to_address_id; cities compare exactly as stored, NULL being one value.
    """
    shipped = (
        headers.where(F.col("status") == status)
        .select(F.col("ship_to_address_id").alias("address_id"))
        .where(F.col("address_id").isNotNull())
        .distinct()
    )
    return (
        customer_addresses(shoppers)
        .join(shipped, "address_id", "left_semi")
        .select("city")
        .distinct()
        .orderBy("city")
    )


def city_coverage(shoppers: DataFrame) -> DataFrame:
    """Per city: distinct non-null salespeople of customers with an address there,
    and the number of (customer, address) pairs, so two addresses of one customer in
    one city count twice."""
    return (
        customer_addresses(shoppers)
        .groupBy("city")
        .agg(
            F.count_distinct("sales_person").alias("sales_persons"),
            F.count(F.lit(1)).alias("customers"),
        )
    )


def join_outer_addresses(shoppers: DataFrame) -> DataFrame:
    """Every customer address with its customer, address fields kept when NULL."""
    return customer_addresses(shoppers).select("address_id", "city", "customer_id", "sales_person")


def models_with_many_products(products: DataFrame, more_than: int = 1) -> DataFrame:
    """Models with more than ``more_than`` products, grouped by (model_id, model_name)
    so that models sharing a name stay apart."""
    return (
        products.groupBy("model_id", "model_name")
        .agg(F.count(F.lit(1)).alias("product_count"))
        .where(F.col("product_count") > more_than)
    )


def non_leaf_products(products: DataFrame) -> DataFrame:
    """Products filed under a category that is the parent of another category."""
    parents = (
        products.select(F.col("parent_category_id").alias("category_id"))
        .where(F.col("category_id").isNotNull())
        .distinct()
    )
    return products.join(parents, "category_id", "left_semi").select(
        "product_id", F.col("name").alias("product_name"), "category_name"
    )


def distinct_categories(products: DataFrame) -> DataFrame:
    """Distinct (category_id, category_name, parent_category_id); NULL is one value."""
    return products.select("category_id", "category_name", "parent_category_id").distinct()


def order_totals(headers: DataFrame) -> DataFrame:
    """One row over all order header rows: largest order_id, row count, rows with a
    ship date and the exact sum of freight."""
    return headers.agg(
        F.max("order_id").alias("max_order_id"),
        F.count(F.lit(1)).alias("row_count"),
        F.count("ship_date").alias("shipped_count"),
        F.sum("freight").alias("freight_sum"),
    )


def late_or_undated_shipments(headers: DataFrame, status: int = 5) -> DataFrame:
    """Shipped orders (``status``) that shipped after their due date or have none."""
    return headers.where(
        (F.col("status") == status)
        & F.col("ship_date").isNotNull()
        & (F.col("due_date").isNull() | (F.col("due_date") < F.col("ship_date")))
    ).select("order_id", "status", "order_date", "due_date", "ship_date")


def rows_with_max_key(df: DataFrame, key: str) -> DataFrame:
    """Every row whose ``key`` equals the table's maximum ``key`` (one broadcast row)."""
    top = df.agg(F.max(key).alias(key))
    return df.join(F.broadcast(top), key, "left_semi")


def line_projection(details: DataFrame) -> DataFrame:
    """Order lines with chosen, renamed and computed columns."""
    return details.select(
        F.col("detail_id").alias("line_id"),
        "product_id",
        F.col("order_qty").alias("qty"),
        (F.col("unit_price") * F.col("unit_price_discount")).alias("discount_amount"),
    )


def line_revenue() -> Column:
    """Revenue of an order line net of its discount, exact (decimal(37,8))."""
    return F.col("order_qty") * F.col("unit_price") * (F.lit(1) - F.col("unit_price_discount"))


def sales_by_category_month(headers: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue net of discounts per top-level category and calendar month of the
    order date, with the month's share of the category's revenue in that year.

    Repeated order and line rows count once (lines by detail_id); lines whose order
    or product is missing drop.  A product's top category is its parent category,
    or its own category when it has no parent.  The share is computed by a window
    partitioned by category and year, so no window spans the whole table.  It is NULL
    in a year without revenue.
    """
    lines = details.dropDuplicates(["detail_id"]).select("order_id", "product_id", line_revenue().alias("_rev"))
    orders = headers.select("order_id", F.date_trunc("month", "order_date").alias("_month")).distinct()
    tops = products.select(
        "product_id", F.coalesce("parent_category_id", "category_id").alias("top_category_id")
    )
    monthly = (
        lines.join(orders, "order_id")
        .join(tops, "product_id")
        .groupBy("top_category_id", F.to_date("_month").alias("month"))
        .agg(F.sum("_rev").cast("decimal(38,8)").alias("revenue"))
    )
    year = Window.partitionBy("top_category_id", F.year("month"))
    share = F.try_divide("revenue", F.sum("revenue").over(year)).cast("double")
    return monthly.withColumn("year_share", F.round(share, 6))
