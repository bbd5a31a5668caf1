"""Distinct counts over any span of months from one small stored row a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tessera.session import fresh_dir
from tessera.sources.tables import write_table

#: Base-2 logarithm of a sketch's registers: at most 16 KB a month, standard error 0.8 %.
REGISTERS = 14


def monthly_sketches(headers: DataFrame, path: str) -> DataFrame:
    """Write one row for each month with orders: the month's first day and a sketch of its
    customers, whose size has a bound however many they are.  Orders without a date are left out."""
    month = F.trunc("order_date", "month").alias("month")
    sketch = F.hll_sketch_agg("customer_id", F.lit(REGISTERS)).alias("customers")
    return write_table(headers.where("order_date is not null").groupBy(month).agg(sketch), path)


def customers_in_spans(months: DataFrame) -> DataFrame:
    """The estimated distinct customers of every span ``from_month`` to ``to_month`` between the
    first stored month and the last, from the stored rows alone.  Months without a row count
    as empty.

    Each first month carries one growing union over the months that follow it, so a span costs
    one merge, not one for each of its months.
    """
    ends = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    calendar = ends.select("first", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("to_month"))
    rows = calendar.join(months.withColumnRenamed("month", "to_month"), "to_month", "left")
    rows = rows.select(F.explode(F.expr("sequence(first, to_month, interval 1 month)")).alias("from_month"), "to_month", "customers")
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    union = F.hll_union_agg("customers").over(so_far)
    return rows.select("from_month", "to_month", F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).cast("double").alias("customers"))


def customer_spans(headers: DataFrame) -> DataFrame:
    """Sketch the customers of every month, then answer all spans from the stored sketches."""
    return customers_in_spans(monthly_sketches(headers, f"{fresh_dir(headers.sparkSession, 'sketches')}/months"))
