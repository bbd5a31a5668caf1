"""Streaming jobs equal their batch counterparts, across batch splits and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.operators import changes
from tessera.streaming import orders, stock


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_batch_changes_nothing(spark, tmp_path):
    base = spark.createDataFrame([(1, 12), (2, 15)], "product_id bigint, qty int")
    log = spark.createDataFrame(
        [(1, 7, dt.datetime(2024, 1, 1), "update", 1, 11), (2, 7, dt.datetime(2024, 1, 2), "commit", None, None)],
        "seq bigint, txn_id bigint, logged_at timestamp_ntz, op string, product_id bigint, qty int",
    )
    root = str(tmp_path / "store")
    stock.upsert(root, stock.committed_changes(log))
    once = _sorted(stock.current_stock(base, root))
    stock.upsert(root, stock.committed_changes(log))
    assert _sorted(stock.current_stock(base, root)) == once == [(1, 11), (2, 15)]


LOG = "seq bigint, txn_id bigint, logged_at timestamp_ntz, op string, product_id bigint, qty int"


def _log(spark, rows):
    """Log rows ``(seq, txn, minutes, op, product, qty)``, minutes after a fixed time."""
    return spark.createDataFrame([(s, t, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m), op, p, q) for s, t, m, op, p, q in rows], LOG)


def test_commit_after_a_rollback_in_an_earlier_batch_counts(spark, tmp_path):
    base = spark.createDataFrame([(1, 5)], "product_id bigint, qty int")
    source, root = str(tmp_path / "log"), str(tmp_path / "store")
    for rows in ([(1, 7, 0, "update", 1, 9), (2, 7, 1, "rollback", None, None)], [(3, 7, 2, "commit", None, None)]):
        _log(spark, rows).coalesce(1).write.mode("append").parquet(source)
        found = stock.run_stock_stream(spark, source, base, root)
    assert _sorted(found) == [(1, 9)]


def test_orders_stream_survives_restart(spark, sf_mid, tmp_path):
    headers = spark.read.parquet(f"{sf_mid}/order_headers.parquet")
    source = str(tmp_path / "headers")
    root = str(tmp_path / "queue")
    as_of = dt.datetime(2024, 7, 1)
    headers.where(F.col("order_id") % 2 == 0).repartition(2).write.parquet(source)
    orders.run_orders_stream(spark, source, root, as_of, max_files_per_trigger=1)
    headers.where(F.col("order_id") % 2 == 1).repartition(2).write.mode("append").parquet(source)
    headers.limit(50).write.mode("append").parquet(source)  # repeated rows arrive again
    resumed = orders.run_orders_stream(spark, source, root, as_of, max_files_per_trigger=1)
    expected = changes.merge_pending_orders(spark.createDataFrame([], "order_id bigint, delayed boolean"), headers, as_of)
    assert _sorted(resumed) == _sorted(expected)
    assert os.path.isdir(os.path.join(root, "_checkpoint"))
