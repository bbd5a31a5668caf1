"""Sales jobs over shoppers, order_headers, order_details and products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import baskets, categories, fulfilment, reports, sketches, timelines
from tessera.operators.changelog import committed_state
from tessera.plans.changelog import COMMITTED_STOCK_SQL, stock_base
from tessera.session import fresh_dir, read_table
from tessera.sources.tables import write_table

# As-of time of the order-date arithmetic and the delayed flag.
ORDERS_AS_OF = dt.datetime(2024, 1, 1)

# Status codes of an order header, 1 to 6, and their names.
STATUS_NAMES = {
    1: "in process",
    2: "approved",
    3: "backordered",
    4: "rejected",
    5: "shipped",
    6: "cancelled",
}


def _sales(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "shoppers"),
        read_table(spark, tables_dir, "order_headers"),
        read_table(spark, tables_dir, "order_details"),
    )


def discount_savings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money each customer name saved through line discounts."""
    return reports.discount_savings(*_sales(spark, tables_dir))


DISCOUNT_SAVINGS_SQL = """
SELECT first_name, last_name, CAST(SUM(amount) AS DECIMAL(38,8)) AS discount_sum
FROM (SELECT DISTINCT s.customer_id, s.first_name, s.last_name,
             d.unit_price_discount * d.unit_price AS amount
      FROM order_details d
      JOIN order_headers h ON d.order_id = h.order_id
      JOIN shoppers s ON h.customer_id = s.customer_id) t
GROUP BY first_name, last_name
ORDER BY first_name NULLS FIRST, last_name NULLS FIRST
"""


def line_discounts_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register and return the ``line_discounts`` view behind the savings report."""
    return reports.view_line_discounts(*_sales(spark, tables_dir))


LINE_DISCOUNTS_SQL = """
SELECT DISTINCT s.customer_id, s.first_name, s.last_name,
       CAST(d.unit_price_discount * d.unit_price AS DECIMAL(25,8)) AS amount
FROM order_details d
JOIN order_headers h ON d.order_id = h.order_id
JOIN shoppers s ON h.customer_id = s.customer_id
"""


def customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer, order header and order line, one row per matching combination."""
    return reports.join_customer_lines(*_sales(spark, tables_dir))


CUSTOMER_LINES_SQL = """
SELECT s.customer_id, s.first_name, s.last_name, h.order_id, d.detail_id, d.product_id,
       d.unit_price, d.unit_price_discount
FROM order_details d
JOIN order_headers h ON d.order_id = h.order_id
JOIN shoppers s ON h.customer_id = s.customer_id
"""


def shipped_order_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct cities that shipped orders went to."""
    return reports.shipped_cities(
        read_table(spark, tables_dir, "order_headers"), read_table(spark, tables_dir, "shoppers")
    )


ADDRESSES_SQL = """
SELECT u.address_id AS address_id, u.city AS city, customer_id, sales_person
FROM (SELECT customer_id, sales_person, UNNEST(addresses) AS u FROM shoppers) x
"""

SHIPPED_CITIES_SQL = f"""
SELECT DISTINCT city FROM ({ADDRESSES_SQL}) a
WHERE address_id IN (SELECT ship_to_address_id FROM order_headers WHERE status = 5)
ORDER BY city NULLS FIRST
"""


def city_salesperson_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: distinct salespeople and customer addresses."""
    return reports.city_coverage(read_table(spark, tables_dir, "shoppers"))


CITY_COVERAGE_SQL = f"""
SELECT city, COUNT(DISTINCT sales_person) AS sales_persons, COUNT(*) AS customers
FROM ({ADDRESSES_SQL}) a GROUP BY city
"""


def customer_address_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer address with its customer."""
    return reports.join_outer_addresses(read_table(spark, tables_dir, "shoppers"))


ADDRESS_LIST_SQL = ADDRESSES_SQL


def models_with_several_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product models with more than one product."""
    return reports.models_with_many_products(read_table(spark, tables_dir, "products"))


MODELS_WITH_MANY_PRODUCTS_SQL = """
SELECT model_id, model_name, COUNT(*) AS product_count
FROM products GROUP BY model_id, model_name HAVING COUNT(*) > 1
"""


def products_in_parent_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products filed under a category that is a parent of another category."""
    return reports.non_leaf_products(read_table(spark, tables_dir, "products"))


NON_LEAF_PRODUCTS_SQL = """
SELECT product_id, name AS product_name, category_name
FROM products
WHERE category_id IN (SELECT parent_category_id FROM products WHERE parent_category_id IS NOT NULL)
"""


def catalogue_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct category triples present in the catalogue."""
    return reports.distinct_categories(read_table(spark, tables_dir, "products"))


DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT category_id, category_name, parent_category_id FROM products
"""


def order_header_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest order id, row counts and total freight of order headers."""
    return reports.order_totals(read_table(spark, tables_dir, "order_headers"))


ORDER_TOTALS_SQL = """
SELECT MAX(order_id) AS max_order_id, COUNT(*) AS row_count, COUNT(ship_date) AS shipped_count,
       CAST(SUM(freight) AS DECIMAL(29,4)) AS freight_sum
FROM order_headers
"""


def late_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped orders that shipped after their due date or have no due date."""
    return reports.late_or_undated_shipments(read_table(spark, tables_dir, "order_headers"))


LATE_SHIPMENTS_SQL = """
SELECT order_id, status, order_date, due_date, ship_date FROM order_headers
WHERE status = 5 AND ship_date IS NOT NULL AND (due_date < ship_date OR due_date IS NULL)
"""


def latest_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order header rows whose order_id is the table's maximum."""
    headers = read_table(spark, tables_dir, "order_headers")
    return reports.rows_with_max_key(headers, "order_id").select(
        "order_id", "customer_id", "order_date", "ship_date"
    )


MAX_KEY_ROWS_SQL = """
SELECT order_id, customer_id, order_date, ship_date FROM order_headers
WHERE order_id = (SELECT MAX(order_id) FROM order_headers)
"""


def order_line_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with renamed and computed columns."""
    return reports.line_projection(read_table(spark, tables_dir, "order_details"))


LINE_PROJECTION_SQL = """
SELECT detail_id AS line_id, product_id, order_qty AS qty,
       CAST(unit_price * unit_price_discount AS DECIMAL(25,8)) AS discount_amount
FROM order_details
"""


def order_line_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact line totals and integer division of quantities by 3."""
    details = read_table(spark, tables_dir, "order_details")
    qty_div = F.call_function("div", F.col("order_qty"), F.lit(3)).cast("int")
    return details.select(
        "detail_id",
        (F.col("order_qty") * F.col("unit_price") * (F.lit(1) - F.col("unit_price_discount")))
        .cast("decimal(38,8)")
        .alias("line_total"),
        qty_div.alias("qty_div"),
        (F.col("order_qty") - F.lit(3) * qty_div).alias("qty_mod"),
    )


LINE_ARITHMETIC_SQL = """
SELECT detail_id,
       CAST(order_qty * unit_price * (1 - unit_price_discount) AS DECIMAL(38,8)) AS line_total,
       CAST(trunc(order_qty / 3) AS INTEGER) AS qty_div,
       CAST(order_qty - 3 * trunc(order_qty / 3) AS INTEGER) AS qty_mod
FROM order_details
"""


def order_date_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day differences, day addition and date formatting on order headers."""
    headers = read_table(spark, tables_dir, "order_headers")
    as_of = F.lit(ORDERS_AS_OF).cast("timestamp_ntz")
    return headers.select(
        "order_id",
        F.datediff("due_date", "order_date").alias("days_to_due"),
        F.timestamp_add("DAY", F.lit(3), F.col("due_date")).alias("due_plus_3"),
        F.date_format("order_date", "yyyy.MM.dd").alias("order_day"),
        F.datediff(as_of, F.col("order_date")).alias("age_days"),
    )


DATE_ARITHMETIC_SQL = """
SELECT order_id,
       CAST(date_diff('day', CAST(order_date AS DATE), CAST(due_date AS DATE)) AS INTEGER) AS days_to_due,
       due_date + INTERVAL 3 DAY AS due_plus_3,
       strftime(order_date, '%Y.%m.%d') AS order_day,
       CAST(date_diff('day', CAST(order_date AS DATE), DATE '2024-01-01') AS INTEGER) AS age_days
FROM order_headers
"""


def order_status_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delayed flag, status name and ship-or-due date of each order header."""
    headers = read_table(spark, tables_dir, "order_headers")
    as_of = F.lit(ORDERS_AS_OF).cast("timestamp_ntz")
    name = F.lit("unknown")
    for code in sorted(STATUS_NAMES, reverse=True):
        name = F.when(F.col("status") == code, F.lit(STATUS_NAMES[code])).otherwise(name)
    return headers.select(
        "order_id",
        F.when(F.col("due_date") < as_of, F.lit(False)).otherwise(F.lit(True)).alias("delayed"),
        name.alias("status_name"),
        F.coalesce("ship_date", "due_date").alias("ship_or_due"),
    )


STATUS_CHOICES_SQL = """
SELECT order_id,
       CASE WHEN due_date < TIMESTAMP '2024-01-01 00:00:00' THEN false ELSE true END AS delayed,
       CASE status WHEN 1 THEN 'in process' WHEN 2 THEN 'approved' WHEN 3 THEN 'backordered'
                   WHEN 4 THEN 'rejected' WHEN 5 THEN 'shipped' WHEN 6 THEN 'cancelled'
                   ELSE 'unknown' END AS status_name,
       COALESCE(ship_date, due_date) AS ship_or_due
FROM order_headers
"""


def category_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per top category and month, with its share of the category's year."""
    return reports.sales_by_category_month(
        read_table(spark, tables_dir, "order_headers"),
        read_table(spark, tables_dir, "order_details"),
        read_table(spark, tables_dir, "products"),
    )


CATEGORY_MONTH_SALES_SQL = """
WITH m AS (
  SELECT COALESCE(p.parent_category_id, p.category_id) AS top_category_id,
         CAST(date_trunc('month', o.order_date) AS DATE) AS month,
         CAST(SUM(d.order_qty * d.unit_price * (1 - d.unit_price_discount)) AS DECIMAL(38,8)) AS revenue
  FROM (SELECT DISTINCT ON (detail_id) * FROM order_details) d
  JOIN (SELECT DISTINCT order_id, order_date FROM order_headers) o ON o.order_id = d.order_id
  JOIN products p ON p.product_id = d.product_id
  GROUP BY 1, 2)
SELECT top_category_id, month, revenue,
       ROUND(CAST(revenue AS DOUBLE) / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY top_category_id, year(month)) AS DOUBLE), 0), 6) AS year_share
FROM m
"""


def companion_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the five others that most orders hold with it."""
    return baskets.bought_together(read_table(spark, tables_dir, "order_details"))


COMPANION_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details),
     n AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY 1),
     p AS (SELECT x.product_id, y.product_id AS companion_id, COUNT(*) AS common_orders
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY common_orders DESC, companion_id) AS rank FROM p)
SELECT product_id, rank, companion_id, common_orders, common_orders / orders AS share
FROM r JOIN n USING (product_id) WHERE rank <= 5
"""


def stock_at_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its product's committed stock at the moment of the order."""
    tables = (read_table(spark, tables_dir, name) for name in ("products", "stock_log", "order_headers", "order_details"))
    return timelines.stock_at_orders(*tables)


STOCK_AT_ORDER_SQL = """
WITH k AS (SELECT txn_id, MIN(logged_at) AS done FROM stock_log WHERE op = 'commit' GROUP BY 1),
     c AS (SELECT product_id, seq, done, CASE WHEN op <> 'delete' THEN qty END AS qty
           FROM stock_log JOIN k USING (txn_id) WHERE op IN ('insert', 'update', 'delete')
           UNION ALL SELECT product_id, -1, TIMESTAMP '0001-01-01', stock_qty FROM products),
     l AS (SELECT d.detail_id, d.order_id, d.product_id, o.order_date
           FROM (SELECT DISTINCT ON (detail_id) * FROM order_details) d
           JOIN (SELECT DISTINCT ON (order_id) * FROM order_headers) o ON o.order_id = d.order_id)
SELECT detail_id, order_id, l.product_id, order_date, LAST(qty ORDER BY seq) AS stock_qty
FROM l LEFT JOIN c ON c.product_id = l.product_id AND c.done <= l.order_date
GROUP BY 1, 2, 3, 4
"""


def category_tree_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every category, alone and with all categories below it."""
    return categories.category_totals(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "order_details"))


CATEGORY_TOTALS_SQL = """
WITH RECURSIVE
  e AS (SELECT DISTINCT parent_category_id AS above, category_id AS below FROM products WHERE parent_category_id IS NOT NULL AND category_id IS NOT NULL),
  c AS (SELECT category_id FROM products WHERE category_id IS NOT NULL UNION SELECT parent_category_id FROM products WHERE parent_category_id IS NOT NULL),
  t AS (SELECT category_id AS above, category_id AS below FROM c UNION SELECT t.above, e.below FROM t JOIN e ON e.above = t.below),
  o AS (SELECT c.category_id, MIN(p.category_name) AS category_name,
               COALESCE(SUM(d.order_qty * d.unit_price * (1 - d.unit_price_discount)), 0) AS own_revenue
        FROM c LEFT JOIN products p ON p.category_id = c.category_id
        LEFT JOIN (SELECT DISTINCT ON (detail_id) * FROM order_details) d ON d.product_id = p.product_id GROUP BY 1)
SELECT a.category_id, a.category_name, a.own_revenue, SUM(b.own_revenue) AS total_revenue
FROM o a JOIN t ON t.above = a.category_id JOIN o b ON b.category_id = t.below GROUP BY 1, 2, 3
"""


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by category, shipping city and month, with every subtotal."""
    tables = (read_table(spark, tables_dir, name) for name in ("order_headers", "order_details", "shoppers", "products"))
    return categories.sales_cube(*tables)


REVENUE_CUBE_SQL = """
WITH a AS (SELECT u.address_id, MIN(u.city) AS city FROM (SELECT UNNEST(addresses) AS u FROM shoppers) GROUP BY 1),
     l AS (SELECT p.category_id, a.city, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
                  d.order_qty * d.unit_price * (1 - d.unit_price_discount) AS revenue
           FROM (SELECT DISTINCT ON (detail_id) * FROM order_details) d
           LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM order_headers) o ON o.order_id = d.order_id
           LEFT JOIN a ON a.address_id = o.ship_to_address_id LEFT JOIN products p ON p.product_id = d.product_id)
SELECT GROUPING(category_id) = 0 AS by_category, GROUPING(city) = 0 AS by_city, GROUPING(month) = 0 AS by_month,
       category_id, city, month, COALESCE(SUM(revenue), 0) AS revenue
FROM l GROUP BY CUBE (category_id, city, month)
"""


def customers_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers of every span of months, from one stored sketch a month."""
    return sketches.customer_spans(read_table(spark, tables_dir, "order_headers"))


def load_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw order lines: accepted ones go to a sales table, the others with their reason to
    a quarantine; returns every line's outcome."""
    headers, details, shoppers, products = (read_table(spark, tables_dir, t) for t in ("order_headers", "order_details", "shoppers", "products"))
    folder = fresh_dir(spark, "sales")
    lines = write_table(fulfilment.checked_lines(headers, details, shoppers, products), f"{folder}/checked")
    write_table(lines.where("reason is null").drop("outcome", "reason"), f"{folder}/sales")
    write_table(lines.where("reason is not null").drop("outcome"), f"{folder}/quarantine")
    return lines


LOAD_SALES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM order_headers), d AS (SELECT DISTINCT ON (detail_id) * FROM order_details),
     l AS (SELECT d.*, o.customer_id, o.order_date, p.category_id,
                  CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                       WHEN o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM shoppers) THEN 'unknown_customer'
                       WHEN p.product_id IS NULL THEN 'unknown_product'
                       WHEN o.ship_date < o.order_date THEN 'ship_after_order'
                       WHEN o.due_date < o.order_date THEN 'due_after_order' END AS reason
           FROM d LEFT JOIN o USING (order_id) LEFT JOIN products p ON p.product_id = d.product_id)
SELECT detail_id, order_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       customer_id, order_date, product_id, category_id,
       CAST(order_qty * unit_price * (1 - unit_price_discount) AS DECIMAL(38,8)) AS line_total
FROM l
"""

# Time at which waiting orders are counted.
ALLOCATED_AT = dt.datetime(2025, 1, 1)


def allocate_waiting_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What can ship and what must wait: committed stock shared out among waiting orders."""
    stock = committed_state(stock_base(spark, tables_dir), read_table(spark, tables_dir, "stock_log"), "product_id", "qty")
    headers, details = read_table(spark, tables_dir, "order_headers"), read_table(spark, tables_dir, "order_details")
    return fulfilment.allocate_stock(stock, headers, details, ALLOCATED_AT)


ALLOCATION_SQL = f"""
WITH o AS (SELECT DISTINCT ON (order_id) * FROM order_headers), d AS (SELECT DISTINCT ON (detail_id) * FROM order_details),
     s AS ({COMMITTED_STOCK_SQL}),
     l AS (SELECT d.detail_id, d.order_id, d.product_id, d.order_qty, GREATEST(COALESCE(s.qty, 0), 0) AS stock,
                  COALESCE(SUM(d.order_qty) OVER (PARTITION BY d.product_id ORDER BY o.order_date, o.order_id, d.detail_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
           FROM d JOIN o USING (order_id) LEFT JOIN s ON s.product_id = d.product_id
           WHERE d.order_qty > 0 AND COALESCE(o.status NOT IN (4, 6), true)
             AND (o.ship_date IS NULL OR o.ship_date > TIMESTAMP '{ALLOCATED_AT}'))
SELECT detail_id, order_id, product_id, order_qty AS requested,
       CAST(GREATEST(0, LEAST(order_qty, stock - before)) AS INTEGER) AS allocated,
       CAST(order_qty - GREATEST(0, LEAST(order_qty, stock - before)) AS INTEGER) AS backordered
FROM l
"""
