"""Dense positions and identity numbers without moving every row to one task.

A global ``row_number()`` with no partition sends the whole table to a single task.
Instead the rows are range-partitioned on the (unique) sort key, sorted within each
range and tagged with ``monotonically_increasing_id`` (range index in the upper bits,
place within the range in the lower 33 bits).  The tagged rows are checkpointed to
the shared folder so that every later use sees the same tags, the per-range counts
(one row per range) are turned into running offsets, and a broadcast join of those
offsets gives each row its position.  Work per task stays at one range's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_PLACE_BITS = 33


def _ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    position: str = "position",
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``position``: each row's 1-based place in the order ``order_by``.

    The sort key must be unique (ties would land in one range and their order would
    be arbitrary).  Ascending keys put NULLs first, as in ``orderBy``.
    """
    n = _ranges(df, num_ranges)
    tagged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_range", F.shiftright("_tag", _PLACE_BITS))
        .withColumn("_place", F.col("_tag").bitwiseAND((1 << _PLACE_BITS) - 1))
    )
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range (at most ``n``), so this small window is cheap.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .withColumn(position, F.col("_offset") + F.col("_place") + F.lit(1))
        .drop("_tag", "_range", "_place", "_offset")
    )


def assign_identity(
    rows: DataFrame,
    key: str,
    seed: int = 1,
    step: int = 1,
    issued: DataFrame | None = None,
    id_col: str = "row_id",
    num_ranges: int | None = None,
) -> DataFrame:
    """Number rows like an ``IDENTITY(seed, step)`` column, in ascending ``key`` order.

    ``rows`` must hold one row per key.  ``issued`` is an earlier load, with columns
    ``key`` and ``id_col``: its keys are skipped and new ids continue after the
    highest id it issued.  Ids are gapless and independent of partitioning.
    """
    start = seed
    if issued is not None:
        rows = rows.join(issued.select(key), key, "left_anti")
        last = issued.agg(F.max(id_col)).first()[0]
        if last is not None:
            start = last + step
    numbered = global_positions(rows, [key], "_pos", num_ranges)
    return numbered.withColumn(
        id_col, F.lit(start).cast("bigint") + F.lit(step).cast("bigint") * (F.col("_pos") - 1)
    ).drop("_pos")


def last_identity(rows: DataFrame, seed: int = 1, step: int = 1, id_col: str = "row_id") -> DataFrame:
    """The last id that :func:`assign_identity` gives to ``rows``, from their number alone;
    no row when there are none."""
    count = rows.agg(F.count("*").alias("n")).where("n > 0")
    return count.select((F.lit(seed) + F.lit(step) * (F.col("n") - 1)).cast("bigint").alias(id_col))


def identity_high_water(loads: DataFrame) -> DataFrame:
    """Last identity issued per table (``IDENT_CURRENT``) and by the latest load
    (``@@IDENTITY``), from rows ``(table_name, load_seq, id)`` of all loads;
    the last id of each load is enough.

    Ids grow with a positive step, so the last id of a load is its largest.
    Returns ``(scope, last_id)``: one row per table and one row ``'latest'``.
    """
    last = F.max_by("id", F.struct("load_seq", "id"))
    per_table = loads.groupBy(F.col("table_name").alias("scope")).agg(last.alias("last_id"))
    latest = loads.agg(last.alias("last_id")).select(F.lit("latest").alias("scope"), "last_id")
    return per_table.unionByName(latest)
