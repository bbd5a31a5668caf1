"""Table-change and data-quality jobs over the sales tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import changes, indexing, quality, reports
from tessera.session import fresh_dir, read_table
from tessera.sources import tables

# Times of the two queue merges.
FIRST_MERGE_AT = dt.datetime(2024, 6, 1)
SECOND_MERGE_AT = dt.datetime(2024, 7, 1)

# Discontinued date set by the guarded update, and the category it lists.
DISCONTINUED_ON = dt.date(2025, 1, 1)
GUARDED_CATEGORY = 10
UNKNOWN_PRODUCT_IDS = (7, 8)

# Order date given to the latest order by the checked change.
CHANGED_ORDER_DATE = dt.datetime(2025, 1, 1)
DISABLED_RULES = ("ship_after_order",)


def order_rules() -> dict:
    """CHECK rules of order headers: ship and due dates not before the order date."""
    return {
        "ship_after_order": (F.col("ship_date") >= F.col("order_date")) | F.col("ship_date").isNull(),
        "due_after_order": (F.col("due_date") >= F.col("order_date")) | F.col("due_date").isNull(),
    }


def reprice_expensive_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise list price by 10% and stock by one where category_id > 35."""
    products = read_table(spark, tables_dir, "products")
    updated = changes.update_where(
        products,
        F.col("category_id") > 35,
        {
            "list_price": F.round(F.col("list_price") * F.lit(1.1).cast("decimal(2,1)"), 4),
            "stock_qty": F.col("stock_qty") + 1,
        },
    )
    return updated.select("product_id", "category_id", "list_price", "stock_qty")


UPDATE_WHERE_SQL = """
SELECT product_id, category_id,
       CASE WHEN category_id > 35 THEN CAST(ROUND(list_price * 1.1, 4) AS DECIMAL(19,4)) ELSE list_price END AS list_price,
       CASE WHEN category_id > 35 THEN stock_qty + 1 ELSE stock_qty END AS stock_qty
FROM products
"""


def drop_orders_shipped_before_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers without the rows whose ship date precedes the order date."""
    headers = read_table(spark, tables_dir, "order_headers")
    return changes.delete_where(headers, F.col("ship_date") < F.col("order_date")).select(
        "order_id", "customer_id", "status", "order_date", "ship_date"
    )


DELETE_WHERE_SQL = """
SELECT order_id, customer_id, status, order_date, ship_date FROM order_headers
WHERE NOT COALESCE(ship_date < order_date, false)
"""


def pending_order_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the pending-orders queue twice, writing it after each merge."""
    headers = read_table(spark, tables_dir, "order_headers")
    folder = fresh_dir(spark, "pending_orders")
    empty = spark.createDataFrame([], "order_id bigint, delayed boolean")
    first = tables.write_table(changes.merge_pending_orders(empty, headers, FIRST_MERGE_AT), f"{folder}/first")
    return tables.write_table(changes.merge_pending_orders(first, headers, SECOND_MERGE_AT), f"{folder}/second")


def _merge_sql(queue_sql: str, t: str) -> str:
    return f"""
WITH o AS (SELECT DISTINCT order_id, ship_date, due_date FROM order_headers),
     q AS ({queue_sql})
SELECT order_id, delayed FROM q
WHERE order_id NOT IN (SELECT order_id FROM o WHERE ship_date <= TIMESTAMP '{t}')
UNION ALL
SELECT order_id, CASE WHEN due_date < TIMESTAMP '{t}' THEN false ELSE true END FROM o
WHERE (ship_date IS NULL OR ship_date > TIMESTAMP '{t}')
  AND order_id NOT IN (SELECT order_id FROM q)
"""


PENDING_ORDERS_SQL = _merge_sql(
    _merge_sql("SELECT NULL::BIGINT AS order_id, NULL::BOOLEAN AS delayed WHERE false", "2024-06-01 00:00:00"),
    "2024-07-01 00:00:00",
)


def discontinue_listed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set a discontinued date on the listed products of one category, guarded so that
    nothing changes if a listed product already has one; writes the products."""
    products = read_table(spark, tables_dir, "products")
    listed = (
        products.where(
            (F.col("category_id") == GUARDED_CATEGORY) & F.col("discontinued_date").isNull()
        )
        .select("product_id")
    )
    unknown = products.sparkSession.createDataFrame(
        [(i,) for i in UNKNOWN_PRODUCT_IDS], "product_id bigint"
    )
    updated = changes.guarded_update(
        products, listed.unionByName(unknown), "product_id", "discontinued_date", DISCONTINUED_ON
    )
    written = tables.write_table(updated, f"{fresh_dir(spark, 'products')}/table")
    return written.select("product_id", "discontinued_date")


GUARDED_UPDATE_SQL = """
SELECT product_id,
       CASE WHEN category_id = 10 AND discontinued_date IS NULL THEN DATE '2025-01-01'
            ELSE discontinued_date END AS discontinued_date
FROM products
"""


def order_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense identity numbers for distinct orders, from 1000 in steps of 10."""
    orders = read_table(spark, tables_dir, "order_headers").select("order_id").distinct()
    return indexing.assign_identity(orders, "order_id", seed=1000, step=10)


ORDER_IDENTITIES_SQL = """
SELECT order_id, 1000 + 10 * (ROW_NUMBER() OVER (ORDER BY order_id) - 1) AS row_id
FROM (SELECT DISTINCT order_id FROM order_headers) o
"""


def identity_last_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last identity per table and overall after numbering products, then employees."""
    products = read_table(spark, tables_dir, "products").select("product_id")
    employees = read_table(spark, tables_dir, "employees").select("employee_id")
    load1 = indexing.last_identity(products, seed=1000, step=10, id_col="id")
    load2 = indexing.last_identity(employees, seed=100, step=1, id_col="id")
    loads = load1.select(F.lit("products").alias("table_name"), F.lit(1).alias("load_seq"), "id").unionByName(
        load2.select(F.lit("employees").alias("table_name"), F.lit(2).alias("load_seq"), "id")
    )
    return indexing.identity_high_water(loads)


IDENTITY_HIGH_WATER_SQL = """
SELECT 'products' AS scope, 1000 + 10 * (COUNT(*) - 1) AS last_id FROM products
UNION ALL SELECT 'employees', 100 + COUNT(*) - 1 FROM employees
UNION ALL SELECT 'latest', 100 + COUNT(*) - 1 FROM employees
"""


def checked_order_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the latest order's date to 2025-01-01 under the order CHECK rules, with
    the ship rule disabled.  Writes the changed headers only when no enabled rule
    is broken; returns the per-rule report either way."""
    headers = read_table(spark, tables_dir, "order_headers")
    is_latest = F.col("order_id") == headers.agg(F.max("order_id")).first()[0]
    new_date = F.lit(CHANGED_ORDER_DATE).cast("timestamp_ntz")
    changed = changes.update_where(headers.where(is_latest), F.lit(True), {"order_date": new_date})
    try:
        report = quality.enforce_checks(changed, order_rules(), DISABLED_RULES)
    except quality.CheckRefused as refused:
        return refused.report
    updated = changes.update_where(headers, is_latest, {"order_date": new_date})
    tables.write_table(updated, f"{fresh_dir(spark, 'order_headers')}/table")
    return report


CHECK_ENFORCE_SQL = """
WITH c AS (SELECT * REPLACE (TIMESTAMP '2025-01-01 00:00:00' AS order_date) FROM order_headers
           WHERE order_id = (SELECT MAX(order_id) FROM order_headers)),
     v AS (SELECT COUNT(*) FILTER (WHERE NOT COALESCE(ship_date >= order_date OR ship_date IS NULL, true)) AS s,
                  COUNT(*) FILTER (WHERE NOT COALESCE(due_date >= order_date OR due_date IS NULL, true)) AS d FROM c)
SELECT 'ship_after_order' AS rule, false AS enabled, s AS violations, d = 0 AS applied FROM v
UNION ALL SELECT 'due_after_order', true, d, d = 0 FROM v
"""


def order_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (order_id, rule) that some order header row breaks, all rules audited."""
    headers = read_table(spark, tables_dir, "order_headers")
    return quality.rule_violations(headers, ["order_id"], order_rules()).distinct()


CHECK_AUDIT_SQL = """
SELECT DISTINCT order_id, 'ship_after_order' AS rule FROM order_headers
WHERE NOT COALESCE(ship_date >= order_date OR ship_date IS NULL, true)
UNION
SELECT DISTINCT order_id, 'due_after_order' FROM order_headers
WHERE NOT COALESCE(due_date >= order_date OR due_date IS NULL, true)
"""


def sales_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys, dangling references and CHECK-rule breaks of the sales tables."""
    headers = read_table(spark, tables_dir, "order_headers")
    details = read_table(spark, tables_dir, "order_details")
    shoppers = read_table(spark, tables_dir, "shoppers")
    products = read_table(spark, tables_dir, "products")

    def tagged(df: DataFrame, check: str) -> DataFrame:
        return df.select(F.lit(check).alias("check"), F.col("value").alias("key_value"), "rows")

    addresses = reports.customer_addresses(shoppers).select("customer_id", "address_id")
    bad_address = (
        headers.where(F.col("ship_to_address_id").isNotNull())
        .groupBy("customer_id", F.col("ship_to_address_id").alias("address_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(addresses, ["customer_id", "address_id"], "left_anti")
        .groupBy(F.col("address_id").alias("value"))
        .agg(F.sum("rows").alias("rows"))
    )
    rule_breaks = (
        quality.rule_violations(headers, ["order_id"], order_rules())
        .groupBy(F.col("rule").alias("check"), F.col("order_id").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parts = [
        tagged(quality.repeated_keys(headers, "order_id"), "repeated_order_id"),
        tagged(quality.repeated_keys(details, "detail_id"), "repeated_detail_id"),
        tagged(quality.missing_references(headers, "customer_id", shoppers, "customer_id"), "unknown_customer"),
        tagged(quality.missing_references(details, "order_id", headers, "order_id"), "unknown_order"),
        tagged(quality.missing_references(details, "product_id", products, "product_id"), "unknown_product"),
        tagged(bad_address, "unknown_address"),
        rule_breaks,
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


ORDER_QUALITY_SQL = """
WITH addr AS (SELECT customer_id, UNNEST(addresses).address_id AS address_id FROM shoppers)
SELECT 'repeated_order_id' AS "check", order_id AS key_value, COUNT(*) AS "rows" FROM order_headers GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL SELECT 'repeated_detail_id', detail_id, COUNT(*) FROM order_details GROUP BY detail_id HAVING COUNT(*) > 1
UNION ALL SELECT 'unknown_customer', customer_id, COUNT(*) FROM order_headers
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers) GROUP BY customer_id
UNION ALL SELECT 'unknown_order', order_id, COUNT(*) FROM order_details
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers) GROUP BY order_id
UNION ALL SELECT 'unknown_product', product_id, COUNT(*) FROM order_details
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
UNION ALL SELECT 'unknown_address', h.ship_to_address_id, COUNT(*) FROM order_headers h
  WHERE h.ship_to_address_id IS NOT NULL AND NOT EXISTS
    (SELECT 1 FROM addr a WHERE a.customer_id = h.customer_id AND a.address_id = h.ship_to_address_id)
  GROUP BY h.ship_to_address_id
UNION ALL SELECT 'ship_after_order', order_id, COUNT(*) FROM order_headers
  WHERE NOT COALESCE(ship_date >= order_date OR ship_date IS NULL, true) GROUP BY order_id
UNION ALL SELECT 'due_after_order', order_id, COUNT(*) FROM order_headers
  WHERE NOT COALESCE(due_date >= order_date OR due_date IS NULL, true) GROUP BY order_id
"""


def salary_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or NULL (employee_id, year, month) keys of the salary history."""
    history = read_table(spark, tables_dir, "salary_history")
    return quality.primary_key_audit(history, ["employee_id", "year", "month"])


SALARY_KEY_AUDIT_SQL = """
SELECT employee_id, year, month, COUNT(*) AS "rows" FROM salary_history
GROUP BY employee_id, year, month
HAVING COUNT(*) > 1 OR employee_id IS NULL OR year IS NULL OR month IS NULL
"""


def product_column_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products breaking the name-length and colour-required column rules."""
    products = read_table(spark, tables_dir, "products")
    return quality.column_rule_audit(products, ["product_id"], not_null=["color"], max_length={"name": 50})


COLUMN_RULE_AUDIT_SQL = """
SELECT product_id, 'name_max_50' AS rule FROM products WHERE length(name) > 50
UNION SELECT product_id, 'color_not_null' FROM products WHERE color IS NULL
"""


# One merge at the streamed queue's time on an empty queue, over the whole table.
STREAMED_QUEUE_SQL = _merge_sql(
    "SELECT NULL::BIGINT AS order_id, NULL::BOOLEAN AS delayed WHERE false", "2024-07-01 00:00:00"
)
