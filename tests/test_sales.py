"""Sales jobs against DuckDB over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tessera.plans import sales
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (sales.discount_savings_report, sales.DISCOUNT_SAVINGS_SQL, True),
    (sales.line_discounts_view, sales.LINE_DISCOUNTS_SQL, False),
    (sales.customer_lines, sales.CUSTOMER_LINES_SQL, False),
    (sales.shipped_order_cities, sales.SHIPPED_CITIES_SQL, True),
    (sales.city_salesperson_coverage, sales.CITY_COVERAGE_SQL, False),
    (sales.customer_address_list, sales.ADDRESS_LIST_SQL, False),
    (sales.models_with_several_products, sales.MODELS_WITH_MANY_PRODUCTS_SQL, False),
    (sales.products_in_parent_categories, sales.NON_LEAF_PRODUCTS_SQL, False),
    (sales.catalogue_categories, sales.DISTINCT_CATEGORIES_SQL, False),
    (sales.order_header_totals, sales.ORDER_TOTALS_SQL, False),
    (sales.late_shipments, sales.LATE_SHIPMENTS_SQL, False),
    (sales.latest_order_rows, sales.MAX_KEY_ROWS_SQL, False),
    (sales.order_line_projection, sales.LINE_PROJECTION_SQL, False),
    (sales.order_line_arithmetic, sales.LINE_ARITHMETIC_SQL, False),
    (sales.order_date_arithmetic, sales.DATE_ARITHMETIC_SQL, False),
    (sales.order_status_choices, sales.STATUS_CHOICES_SQL, False),
    (sales.category_month_sales, sales.CATEGORY_MONTH_SALES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_job_matches_sql(spark, sf_mid, job, sql, ordered):
    assert_same_rows(job(spark, sf_mid).collect(), duckdb_rows(sf_mid, sql), ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_job_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql), ordered)


def test_line_discounts_view_is_registered(spark, sf_small):
    sales.line_discounts_view(spark, sf_small)
    assert spark.catalog.tableExists("line_discounts")
