"""Pairs of distinct first and last names, enumerated or sampled without a Cartesian
join.

Each distinct name gets a dense index (see :mod:`tessera.operators.indexing`), so
pair number ``p`` stands for (first ``p div L``, last ``p mod L``) where ``L`` is the
number of distinct last names.  Listing all pairs is then a distributed range
joined on the indices; sampling draws pair numbers from a seeded hash and joins
only the ``n`` drawn ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.operators.indexing import global_positions


class TooManyPairs(ValueError):
    """More pairs were asked for than half of all distinct pairs."""


def indexed_values(df: DataFrame, column: str, index: str) -> tuple[DataFrame, int]:
    """Distinct non-NULL values of ``column`` with a 0-based dense ``index`` in
    ascending order, and how many there are."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    indexed = global_positions(values, [column], index).withColumn(index, F.col(index) - 1)
    count = indexed.agg(F.count(F.lit(1))).first()[0]
    return indexed, count


def _pairs_for(numbers: DataFrame, firsts: DataFrame, lasts: DataFrame, n_last: int) -> DataFrame:
    return (
        numbers.select(
            F.call_function("div", F.col("pair"), F.lit(n_last)).alias("_fi"), F.pmod(F.col("pair"), F.lit(n_last)).alias("_li")
        )
        .join(firsts, "_fi")
        .join(lasts, "_li")
        .select("first_name", "last_name")
    )


def all_pairs(people: DataFrame) -> DataFrame:
    """Every (first_name, last_name) pair of the distinct non-NULL names of ``people``."""
    firsts, n_first = indexed_values(people, "first_name", "_fi")
    lasts, n_last = indexed_values(people, "last_name", "_li")
    total = n_first * n_last
    if total == 0:
        return people.sparkSession.createDataFrame([], "first_name string, last_name string")
    parts = max(people.sparkSession.sparkContext.defaultParallelism, total // 1_000_000 + 1)
    numbers = people.sparkSession.range(0, total, numPartitions=parts).select(F.col("id").alias("pair"))
    return _pairs_for(numbers, firsts, lasts, n_last)


def sample_unique_pairs(people: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` distinct (first_name, last_name) pairs drawn uniformly without
    replacement from all pairs of distinct non-NULL names.

    Raises :class:`TooManyPairs` when ``n`` exceeds half of all pairs (exactly half
    is allowed).  Draw ``k`` is the 63-bit hash ``xxhash64(seed, k)``; draws at or
    above the largest multiple of ``P`` below 2^63 are rejected so the rest map to
    pair numbers ``mod P`` with equal chances.  The first ``n`` distinct pair numbers
    in draw order are kept, which is sampling without replacement.  The same seed
    gives the same pairs on any cluster layout.
    """
    firsts, n_first = indexed_values(people, "first_name", "_fi")
    lasts, n_last = indexed_values(people, "last_name", "_li")
    total = n_first * n_last
    if n > total // 2:
        raise TooManyPairs(f"asked for {n} pairs, at most {total // 2} of {total} allowed")
    spark = people.sparkSession
    if n <= 0:
        return spark.createDataFrame([], "first_name string, last_name string")
    draws = 2 * n + 64
    usable = (2**63 // total) * total
    while True:
        hashed = spark.range(0, draws).select(
            F.col("id").alias("draw"),
            F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit(2**63 - 1)).alias("h"),
        )
        if usable < 2**63:
            hashed = hashed.where(F.col("h") < F.lit(usable))
        drawn = (
            hashed.select("draw", F.pmod(F.col("h"), F.lit(total)).alias("pair"))
            .groupBy("pair")
            .agg(F.min("draw").alias("draw"))
            .orderBy("draw")
            .limit(n)
        )
        chosen = drawn.checkpoint(eager=True)
        if chosen.count() == n:
            break
        draws *= 2
    return _pairs_for(chosen, firsts, lasts, n_last)
