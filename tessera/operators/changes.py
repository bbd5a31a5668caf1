"""Set-based table changes: each takes the current table and returns the next one.

Parquet files are immutable, so ``UPDATE``, ``DELETE`` and ``MERGE`` are written as
projections, filters and joins over the whole table and the caller writes the
result to a new path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F


class GuardFailed(RuntimeError):
    """A guarded change found rows that forbid it; nothing was changed."""


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE df SET col = expr, ... WHERE condition``.

    All assignments are evaluated against the old row, and a NULL condition leaves
    the row unchanged.  Assigned columns keep their types.
    """
    types = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.when(condition, value.cast(types[name])).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE FROM df WHERE condition``; a row whose condition is NULL stays."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def merge_pending_orders(queue: DataFrame, headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Upsert the queue ``(order_id, delayed)`` of orders not yet shipped at ``as_of``.

    Repeated header rows count once.  A queued order that shipped by ``as_of`` is
    removed.  An order not queued whose ship date is later or NULL is added, with
    ``delayed`` false when its due date has passed and true otherwise (also for a
    NULL due date).  Queued rows that stay keep their flag; queued ids missing from
    the headers stay.  Status is not consulted.  Merging again at the same time
    changes nothing.
    """
    t = F.lit(as_of).cast("timestamp_ntz")
    orders = headers.select("order_id", "ship_date", "due_date").distinct()
    shipped = orders.where(F.col("ship_date") <= t).select("order_id")
    kept = queue.select("order_id", "delayed").join(shipped, "order_id", "left_anti")
    added = (
        orders.where(F.col("ship_date").isNull() | (F.col("ship_date") > t))
        .join(queue.select("order_id"), "order_id", "left_anti")
        .select(
            "order_id",
            F.when(F.col("due_date") < t, F.lit(False)).otherwise(F.lit(True)).alias("delayed"),
        )
    )
    return kept.unionByName(added)


def guarded_update(
    table: DataFrame,
    ids: DataFrame,
    key: str,
    column: str,
    value,
) -> DataFrame:
    """Set ``column = value`` on the rows whose ``key`` is listed in ``ids``, unless a
    listed row already has a non-NULL ``column``: then raise :class:`GuardFailed`
    before anything is computed or written.  Unknown and repeated ids are ignored.
    """
    listed = ids.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    blocked = table.join(listed, key, "left_semi").where(F.col(column).isNotNull())
    if not blocked.isEmpty():
        raise GuardFailed(f"a listed row already has {column}; nothing changed")
    flagged = listed.withColumn("_listed", F.lit(True))
    col_type = dict(table.dtypes)[column]
    return (
        table.join(flagged, key, "left")
        .withColumn(
            column,
            F.when(F.col("_listed"), F.lit(value).cast(col_type)).otherwise(F.col(column)),
        )
        .drop("_listed")
    )
