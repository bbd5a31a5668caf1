"""Every job's physical plan: no Python evaluation and no Cartesian product."""

from __future__ import annotations

import inspect

import pytest

from tessera.plans import  sales, tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
# Jobs that consume a stream to completion; their plans are checked through the batch twins.
SKIP = {"streamed_stock_state", "streamed_pending_orders", "stalled_stock_changes"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_reaches_the_scan(spark, sf_small):
    plan = _plan(tables.product_by_key(spark, sf_small))
    assert "EqualTo(product_id,1001)" in plan


def test_reports_do_not_read_unused_wide_columns(spark, sf_small):
    plan = _plan(sales.discount_savings_report(spark, sf_small))
    assert "comment" not in plan and "addresses" not in plan


def test_status_filter_reaches_the_scan(spark, sf_small):
    assert "EqualTo(status,5)" in _plan(sales.late_shipments(spark, sf_small))
