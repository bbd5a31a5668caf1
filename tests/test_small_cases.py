"""Small hand-built scenarios with hand-derived answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import changes, graph, indexing, quality
from tessera.plans.changes import order_rules

T = dt.datetime(2024, 3, 1, 12, 0)


def _four_orders(spark):
    rows = [(i, T + dt.timedelta(days=10), T + dt.timedelta(days=7)) for i in range(1, 5)]
    return spark.createDataFrame(rows, "order_id bigint, ship_date timestamp_ntz, due_date timestamp_ntz")


def test_merge_timeline(spark):
    headers = _four_orders(spark)
    empty = spark.createDataFrame([], "order_id bigint, delayed boolean")
    at_t = changes.merge_pending_orders(empty, headers, T)
    assert sorted(at_t.collect()) == [(i, True) for i in range(1, 5)]
    late = changes.merge_pending_orders(empty, headers, T + dt.timedelta(days=8))
    assert sorted(late.collect()) == [(i, False) for i in range(1, 5)]
    shipped = changes.merge_pending_orders(late, headers, T + dt.timedelta(days=10))
    assert shipped.count() == 0


def test_identity_loads(spark):
    first = indexing.assign_identity(spark.createDataFrame([(1,)], "k bigint"), "k", seed=1000, step=10, id_col="id")
    second = indexing.assign_identity(spark.createDataFrame([(1,)], "k bigint"), "k", seed=100, step=1, id_col="id")
    loads = first.select(F.lit("a").alias("table_name"), F.lit(1).alias("load_seq"), "id").unionByName(
        second.select(F.lit("b").alias("table_name"), F.lit(2).alias("load_seq"), "id")
    )
    got = {r.scope: r.last_id for r in indexing.identity_high_water(loads).collect()}
    assert got == {"a": 1000, "b": 100, "latest": 100}


def test_check_rules_toggle(spark):
    moved = spark.createDataFrame(
        [(1, T + dt.timedelta(days=30), T + dt.timedelta(days=10), T + dt.timedelta(days=7))],
        "order_id bigint, order_date timestamp_ntz, ship_date timestamp_ntz, due_date timestamp_ntz",
    )
    with pytest.raises(quality.CheckRefused):
        quality.enforce_checks(moved, order_rules())
    with pytest.raises(quality.CheckRefused):
        quality.enforce_checks(moved, order_rules(), disabled=["ship_after_order"])
    report = quality.enforce_checks(moved, order_rules(), disabled=["ship_after_order", "due_after_order"])
    assert {r.rule: r.violations for r in report.collect()} == {"ship_after_order": 1, "due_after_order": 1}
    audit = quality.rule_violations(moved, ["order_id"], order_rules())
    assert sorted(r.rule for r in audit.collect()) == ["due_after_order", "ship_after_order"]


def test_movie_graph_script(spark):
    nodes = spark.createDataFrame([], "element_id bigint, label string, title string, released bigint, stars double, box_office bigint, name string, born bigint")
    rels = spark.createDataFrame([], "element_id bigint, src bigint, dst bigint, type string, roles array<string>")
    new = spark.createDataFrame(
        [(1, "Movie", "First", 2020, None, None), (2, "Movie", "Second", 2022, None, None),
         (3, "Person", None, None, "P", 1985), (4, "Person", None, None, "Q", 1967)],
        "element_id bigint, label string, title string, released bigint, name string, born bigint",
    )
    nodes = graph.create_nodes(nodes, new)
    rels = graph.create_relationships(nodes, rels, spark.createDataFrame(
        [(5, 3, 2, "ACTED_IN", ["a"]), (6, 4, 2, "ACTED_IN", ["b"])], rels.schema))
    nodes = graph.set_properties(nodes, F.col("element_id") == 1,
                                 {"stars": F.lit(8.4), "box_office": F.lit(10_000_000), "released": F.lit(2021)})
    first = nodes.where("element_id = 1").first()
    assert (first.stars, first.box_office, first.released) == (8.4, 10_000_000, 2021)
    rels = graph.delete_relationships(nodes, rels, F.col("element_id") == 4, "ACTED_IN")
    assert nodes.count() == 4 and [r.element_id for r in rels.collect()] == [5]
    assert sorted(r.element_id for r in graph.nodes_with_label(nodes, "Movie").collect()) == [1, 2]
    never = graph.without_relation(nodes, rels, "ACTED_IN", "Person", "Movie")
    assert [r.element_id for r in never.collect()] == [4]


def test_last_identity_is_known_from_the_count(spark):
    rows = spark.createDataFrame([(7,), (3,), (5,)], "k int")
    numbered = indexing.assign_identity(rows, "k", seed=100, step=10)
    assert indexing.last_identity(rows, seed=100, step=10).first()[0] == max(r.row_id for r in numbered.collect()) == 120
    assert indexing.last_identity(rows.limit(0)).isEmpty()
