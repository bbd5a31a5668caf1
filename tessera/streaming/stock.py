"""Committed stock state kept current from the stock change log read as a stream.

Changes and commits are joined as two streams on their transaction, so a change takes effect
in the batch in which the later of the two arrives; a rollback without a commit never lets it
through.  Each change keeps its sequence number, deletions included, so a transaction that
commits late cannot undo a later change: the result equals applying all committed changes in
sequence order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.changelog import CHANGE_OPS
from tessera.sources.tables import append_to_table
from tessera.streaming.files import read_files, start

CHANGES = "product_id bigint, seq bigint, present boolean, qty int"


def committed_changes(log: DataFrame) -> DataFrame:
    """The changes of committed transactions, from the log as a table or a stream.  On a stream
    a transaction may commit at any later time, so its changes are remembered without limit."""
    changes = log.where(F.col("op").isin(*CHANGE_OPS)).select(
        F.col("product_id").cast("bigint"), F.col("seq").cast("bigint"), (F.col("op") != "delete").alias("present"),
        F.when(F.col("op") != "delete", F.col("qty")).cast("int").alias("qty"), "txn_id",
    )
    commits = log.where(F.col("op") == "commit").select(F.col("txn_id").alias("committed"))
    return changes.join(commits, F.expr("txn_id = committed")).drop("txn_id", "committed")


def _newest(changes: DataFrame) -> DataFrame:
    """The change with the highest ``seq`` of each product."""
    return changes.groupBy("product_id").agg(F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in ("present", "qty")])


def upsert(root: str, changes: DataFrame) -> None:
    """Add the newest of ``changes`` for each product to the table under ``root``; only
    changed products are written."""
    append_to_table(_newest(changes), f"{root}/stock")


def current_stock(base: DataFrame, root: str) -> DataFrame:
    """The maintained table: one row per present product with its quantity, from the rows
    added under ``root`` and, for products without any, from ``base`` (product_id, qty)."""
    added = base.sparkSession.read.schema(CHANGES).parquet(f"{root}/stock")
    first = base.selectExpr("cast(product_id as bigint) as product_id", "cast(-9223372036854775808 as bigint) as seq", "true as present", "cast(qty as int) as qty")
    return _newest(first.unionByName(added)).where("present").select("product_id", "qty")


def start_stock_stream(
    spark: SparkSession, log_path: str, root: str, max_files_per_trigger: int | None = None, processing_time: str | None = None
) -> StreamingQuery:
    """Start keeping the stock table under ``root`` current from the log files at
    ``log_path`` (see :func:`tessera.streaming.files.start`)."""
    upsert(root, spark.createDataFrame([], CHANGES))  # so that the table exists before the first batch
    changes = committed_changes(read_files(spark, log_path, max_files_per_trigger))
    return start(changes.writeStream.foreachBatch(lambda batch, _: upsert(root, batch)), root, processing_time)


def run_stock_stream(spark: SparkSession, log_path: str, base: DataFrame, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every log file available at ``log_path`` and return the maintained
    stock table; a later call resumes where this one stopped."""
    start_stock_stream(spark, log_path, root, max_files_per_trigger).awaitTermination()
    return current_stock(base, root)
