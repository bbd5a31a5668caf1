"""The pending-orders queue kept current from order headers read as a stream.

All orders are judged at one fixed time, and an order once seen as shipped stays out, so the
queue does not depend on arrival order, batch boundaries or repeated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.tables import append_to_table
from tessera.streaming.files import read_files, start

ORDERS = "order_id bigint, shipped boolean, delayed boolean"


def upsert(root: str, headers: DataFrame, as_of: dt.datetime) -> None:
    """Add each order of ``headers`` to the table under ``root``: whether it has shipped by
    ``as_of``, and its flag in the queue, false when its due date has passed by then."""
    t = F.lit(as_of).cast("timestamp_ntz")
    shipped, overdue = (F.coalesce(test, F.lit(False)) for test in (F.col("ship_date") <= t, F.col("due_date") < t))
    append_to_table(headers.select("order_id", shipped.alias("shipped"), (~overdue).alias("delayed")).distinct(), f"{root}/orders")


def current_queue(spark: SparkSession, root: str) -> DataFrame:
    """The orders not yet shipped, with their flag."""
    orders = spark.read.schema(ORDERS).parquet(f"{root}/orders")
    found = orders.groupBy("order_id").agg(F.max("shipped").alias("shipped"), F.min("delayed").alias("delayed"))
    return found.where("not shipped").select("order_id", "delayed")


def start_orders_stream(
    spark: SparkSession, headers_path: str, root: str, as_of: dt.datetime,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping the queue under ``root`` current from the order-header files at
    ``headers_path`` (see :func:`tessera.streaming.files.start`), judging orders at ``as_of``."""
    headers = read_files(spark, headers_path, max_files_per_trigger)
    upsert(root, spark.createDataFrame([], headers.schema), as_of)  # so that the table exists before the first batch
    return start(headers.writeStream.foreachBatch(lambda batch, _: upsert(root, batch, as_of)), root, processing_time)


def run_orders_stream(spark: SparkSession, headers_path: str, root: str, as_of: dt.datetime, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every order-header file available at ``headers_path`` and return the
    queue; a later call resumes where this one stopped."""
    start_orders_stream(spark, headers_path, root, as_of, max_files_per_trigger).awaitTermination()
    return current_queue(spark, root)
