"""Table-change, identity and quality jobs: SQL checks plus failure and property tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import changes, indexing, quality
from tessera.plans import changes as plans
from tessera.plans import tables as table_plans
from tessera.sources import tables
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (table_plans.products_scan, table_plans.SCAN_PRODUCTS_SQL),
    (table_plans.typed_rate_load, table_plans.RATES_SQL),
    (table_plans.append_missing_currencies, table_plans.APPEND_CURRENCIES_SQL),
    (table_plans.replace_with_out_of_stock, table_plans.OUT_OF_STOCK_SQL),
    (table_plans.product_by_key, table_plans.PRODUCT_BY_KEY_SQL),
    (plans.reprice_expensive_categories, plans.UPDATE_WHERE_SQL),
    (plans.drop_orders_shipped_before_ordered, plans.DELETE_WHERE_SQL),
    (plans.pending_order_queue, plans.PENDING_ORDERS_SQL),
    (plans.discontinue_listed_products, plans.GUARDED_UPDATE_SQL),
    (plans.order_identities, plans.ORDER_IDENTITIES_SQL),
    (plans.identity_last_values, plans.IDENTITY_HIGH_WATER_SQL),
    (plans.checked_order_change, plans.CHECK_ENFORCE_SQL),
    (plans.order_rule_audit, plans.CHECK_AUDIT_SQL),
    (plans.sales_quality_audit, plans.ORDER_QUALITY_SQL),
    (plans.salary_key_audit, plans.SALARY_KEY_AUDIT_SQL),
    (plans.product_column_audit, plans.COLUMN_RULE_AUDIT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid).collect(), duckdb_rows(sf_mid, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql))


def test_update_sees_old_row(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, None, 5)], "k int, a int, b int")
    out = changes.update_where(df, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")})
    assert sorted(out.collect()) == [(1, 20, 10), (2, None, 5)]


def test_delete_keeps_null_condition(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 1)], "k int, v int")
    assert sorted(r.k for r in changes.delete_where(df, F.col("v") > 2).collect()) == [2, 3]


def test_merge_is_idempotent_and_follows_time(spark):
    t = dt.datetime(2024, 1, 10)
    headers = spark.createDataFrame(
        [
            (1, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 20)),  # shipped before t
            (2, None, dt.datetime(2024, 1, 1)),  # unshipped, overdue
            (2, None, dt.datetime(2024, 1, 1)),  # repeated row
            (3, dt.datetime(2024, 2, 1), None),  # ships later, no due date
        ],
        "order_id bigint, ship_date timestamp_ntz, due_date timestamp_ntz",
    )
    queue = spark.createDataFrame([(1, True), (9, True)], "order_id bigint, delayed boolean")
    once = changes.merge_pending_orders(queue, headers, t)
    rows = sorted(once.collect())
    assert rows == [(2, False), (3, True), (9, True)]
    again = changes.merge_pending_orders(spark.createDataFrame(rows, once.schema), headers, t)
    assert sorted(again.collect()) == rows


def test_guarded_update_refuses_when_a_listed_row_has_a_date(spark):
    products = spark.createDataFrame(
        [(1, None), (2, dt.date(2020, 1, 1))], "product_id bigint, discontinued_date date"
    )
    ids = spark.createDataFrame([(1,), (2,)], "product_id bigint")
    with pytest.raises(changes.GuardFailed):
        changes.guarded_update(products, ids, "product_id", "discontinued_date", dt.date(2025, 1, 1))


def test_guarded_update_case_b_on_tables(spark, sf_mid):
    products = spark.read.parquet(f"{sf_mid}/products.parquet")
    listed = products.where(F.col("category_id") == 10).select("product_id")
    has_date = listed.join(products.where(F.col("discontinued_date").isNotNull()), "product_id", "left_semi")
    if has_date.isEmpty():
        pytest.skip("no listed product carries a date at this scale")
    with pytest.raises(changes.GuardFailed):
        changes.guarded_update(products, listed, "product_id", "discontinued_date", dt.date(2025, 1, 1))


def test_check_enforce_refuses_and_accepts(spark):
    rows = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1), None)],
        "order_id bigint, order_date timestamp_ntz, ship_date timestamp_ntz, due_date timestamp_ntz",
    )
    with pytest.raises(quality.CheckRefused) as refused:
        quality.enforce_checks(rows, plans.order_rules())
    assert {r.rule: r.violations for r in refused.value.report.collect()} == {
        "ship_after_order": 1,
        "due_after_order": 0,
    }
    report = quality.enforce_checks(rows, plans.order_rules(), disabled=["ship_after_order"])
    assert all(r.applied for r in report.collect())


def test_identity_is_gapless_and_continues(spark):
    rows = spark.range(0, 1000).select((F.col("id") * 7).alias("k"))
    first = indexing.assign_identity(rows.where("k < 3000"), "k", seed=1000, step=10, num_ranges=5)
    ids = sorted(r.row_id for r in first.collect())
    assert ids == list(range(1000, 1000 + 10 * len(ids), 10))
    second = indexing.assign_identity(rows, "k", seed=1000, step=10, issued=first, num_ranges=3)
    more = sorted((r.k, r.row_id) for r in second.collect())
    assert more[0] == (3003, 1000 + 10 * len(ids))
    assert [r for _, r in more] == list(range(more[0][1], more[0][1] + 10 * len(more), 10))


def test_identity_does_not_depend_on_partitioning(spark):
    rows = spark.range(0, 500).select((F.col("id") * 3 % 1001).alias("k"))
    a = sorted(indexing.assign_identity(rows, "k", num_ranges=1).collect())
    b = sorted(indexing.assign_identity(rows.repartition(7), "k", num_ranges=9).collect())
    assert a == b


def test_typed_load_rejects_nulls(spark, tmp_path):
    df = spark.createDataFrame([("EUR", None, None)], "currency string, pln decimal(19,4), quoted_at timestamp_ntz")
    with pytest.raises(tables.NullInRequiredColumn):
        tables.load_typed_table(df, table_plans.RATE_SCHEMA, str(tmp_path / "rates"))
    assert not (tmp_path / "rates").exists()
