"""Tables that are replaced, appended to or refused."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.plans.tables import RATE_SCHEMA
from tessera.sources import tables


def test_replace_from_query_over_itself(spark):
    first = tables.replace_from_query(spark.range(10).withColumn("even", F.col("id") % 2 == 0), "numbers")
    replaced = tables.replace_from_query(spark.table("numbers").where("even"), "numbers")
    assert sorted(r.id for r in replaced.collect()) == [0, 2, 4, 6, 8]
    assert sorted(r.id for r in spark.table("numbers").collect()) == [0, 2, 4, 6, 8]
    assert first.count() == 10  # what was read earlier is still intact


def test_typed_reload_drops_earlier_contents(spark, sf_small):
    rates = spark.read.parquet(f"{sf_small}/currency_rates.parquet")
    tables.load_typed_table(rates, RATE_SCHEMA, "rates")
    assert tables.load_typed_table(rates.limit(3), RATE_SCHEMA, "rates").count() == 3
    assert spark.table("rates").count() == 3


def test_appends_write_only_their_rows_and_none_is_lost(spark, tmp_path):
    path = tmp_path / "t"
    tables.write_table(spark.range(1), str(path))
    before = {f: f.stat().st_mtime_ns for f in path.rglob("*.parquet")}
    for value in (10, 20):
        found = tables.append_to_table(spark.range(value, value + 1), str(path))
    assert sorted(r.id for r in found.collect()) == [0, 10, 20]
    assert {f: f.stat().st_mtime_ns for f in before} == before
    assert sum(spark.read.parquet(str(f)).count() for f in path.rglob("*.parquet")) == 3


def test_a_refused_load_leaves_no_table(spark):
    schema = StructType([StructField("code", StringType(), nullable=False)])
    tables.load_typed_table(spark.createDataFrame([("EUR",)], "code string"), schema, "codes")
    with pytest.raises(tables.NullInRequiredColumn):
        tables.load_typed_table(spark.createDataFrame([(None,)], "code string"), schema, "codes")
    with pytest.raises(AnalysisException):
        spark.table("codes").count()
