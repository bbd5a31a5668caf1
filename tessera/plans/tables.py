"""Table jobs: scans, typed loads, appends, replacements and point lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampNTZType

from tessera.session import fresh_dir, read_table
from tessera.sources import tables

# Declared schema of the currency rate table: code and rate are required.
RATE_SCHEMA = StructType(
    [
        StructField("currency", StringType(), nullable=False),
        StructField("pln", DecimalType(19, 4), nullable=False),
        StructField("quoted_at", TimestampNTZType(), nullable=True),
    ]
)

# Quote time given to rate rows appended without one.
DEFAULT_QUOTED_AT = dt.datetime(2025, 1, 1)

# The product looked up by key.
LOOKUP_PRODUCT_ID = 1001


def products_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every products row with all columns unchanged."""
    return read_table(spark, tables_dir, "products")


SCAN_PRODUCTS_SQL = "SELECT * FROM products"


def typed_rate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load currency_rates into a rate table with its declared schema, dropping any
    earlier contents, and read it back."""
    rates = read_table(spark, tables_dir, "currency_rates")
    return tables.load_typed_table(rates, RATE_SCHEMA, "typed_rates")


RATES_SQL = "SELECT currency, pln, quoted_at FROM currency_rates"


def append_missing_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a rate row, naming only the currency, for each priced currency with no
    rate; the rate stays NULL and the quote time takes its default."""
    target = fresh_dir(spark, "currency_rates")
    rates = tables.write_table(read_table(spark, tables_dir, "currency_rates"), target)
    missing = (
        read_table(spark, tables_dir, "price_list")
        .select("currency")
        .distinct()
        .join(rates.select("currency"), "currency", "left_anti")
    )
    rows = tables.rows_to_append(rates.schema, missing, {"quoted_at": DEFAULT_QUOTED_AT})
    return tables.append_to_table(rows, target)


APPEND_CURRENCIES_SQL = """
SELECT currency, pln, quoted_at FROM currency_rates
UNION ALL
SELECT DISTINCT currency, CAST(NULL AS DECIMAL(19,4)), TIMESTAMP '2025-01-01 00:00:00'
FROM price_list WHERE currency NOT IN (SELECT currency FROM currency_rates)
"""


def replace_with_out_of_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refill a products table with its own rows whose stock is zero."""
    table = "products_to_reorder"
    tables.replace_from_query(read_table(spark, tables_dir, "products"), table)
    return tables.replace_from_query(spark.table(table).where(F.col("stock_qty") == 0), table)


OUT_OF_STOCK_SQL = "SELECT * FROM products WHERE stock_qty = 0"


def product_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point lookup of one product by primary key (pushed to the Parquet scan)."""
    return read_table(spark, tables_dir, "products").where(
        F.col("product_id") == LOOKUP_PRODUCT_ID
    )


PRODUCT_BY_KEY_SQL = f"SELECT * FROM products WHERE product_id = {LOOKUP_PRODUCT_ID}"
