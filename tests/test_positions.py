"""Dense positions against Python's sort, for random keys with NULLs and ties."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.indexing import global_positions


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_positions_match_python_sort(spark, ranges):
    rng = random.Random(ranges)
    rows = [(rng.choice([None, *range(30)]), i) for i in rng.sample(range(10_000), 700)]
    df = spark.createDataFrame(rows, "days int, loan_id bigint").repartition(5)
    order = [F.col("days").asc_nulls_first(), F.col("loan_id").asc()]
    got = sorted((r.position, r.days, r.loan_id) for r in global_positions(df, order, num_ranges=ranges).collect())
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert got == [(i + 1, d, k) for i, (d, k) in enumerate(expected)]


def test_descending_order(spark):
    df = spark.range(0, 300).select((F.col("id") * 7 % 300).alias("k"))
    got = sorted((r.position, r.k) for r in global_positions(df, [F.col("k").desc()], num_ranges=4).collect())
    assert [k for _, k in got] == list(range(299, -1, -1))
