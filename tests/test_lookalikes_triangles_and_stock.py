"""Mistyped registrations, acting triangles, customer sketches, loaded sales and shared-out
stock: against SQL on whole tables, and against plain Python on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
from collections import defaultdict

import pytest

from tessera.operators import fulfilment, lookalikes, sketches, triangles
from tessera.plans import graph, library, sales
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (library.mistyped_registrations, library.MISTYPED_REGISTRATIONS_SQL),
    (graph.acting_triangles, graph.ACTING_TRIANGLES_SQL),
    (sales.load_sales, sales.LOAD_SALES_SQL),
    (sales.allocate_waiting_orders, sales.ALLOCATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))


def _edits_of(text: str, letters: str) -> set[str]:
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return {
        *(a + b[1:] for a, b in cuts if b), *(a + c + b for a, b in cuts for c in letters),
        *(a + c + b[1:] for a, b in cuts if b for c in letters), *(a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1),
    } - {text}


def test_lookalikes_equal_trying_every_edit(spark):
    rng = random.Random(5)

    def word():
        return "".join(rng.choices("abé", k=rng.randrange(5)))

    people = [(word(), word(), rng.choice(["1", "12", "21"])) for _ in range(150)] + [("x" * 3000, "a", "1"), ("x" * 2999 + "y", "a", "1")]
    docs = [(i, json.dumps(dict(zip(lookalikes.COMPARED, (f" {a.upper()}\t", b, c), strict=True)))) for i, (a, b, c) in enumerate(people)]
    docs += [(900, '{"surname": "a", "name": null, "birth_date": "1"}'), (901, "no document"), (902, None)]
    wanted = set()
    for (i, a), (j, b) in itertools.combinations(enumerate(people), 2):
        changed = [(x, y) for x, y in zip(a, b, strict=True) if x != y]
        if not changed:
            wanted.add((i, j, 0))
        elif len(changed) == 1 and (len(changed[0][0]) > 99 or changed[0][1] in _edits_of(changed[0][0], "abé12")):
            wanted.add((i, j, 1))
    found = [tuple(r) for r in lookalikes.reader_lookalikes(spark.createDataFrame(docs, "reader_id bigint, doc string")).collect()]
    assert set(found) == wanted and len(found) == len(wanted)


def test_triangles_with_a_cast_of_most_people(spark):
    rng = random.Random(3)
    played = {(p, 1000) for p in range(40)} | {(rng.randrange(60), 1001 + rng.randrange(25)) for _ in range(90)}
    casts, partners = defaultdict(set), defaultdict(set)
    for p, m in played:
        casts[m].add(p)
    for cast in casts.values():
        for p in cast:
            partners[p] |= cast - {p}
    nodes = [(i, "Person", "same name") for i in range(62)] + [(m, "Movie", None) for m in casts]
    rels = [(p, m, "ACTED_IN") if p % 3 else (m, p, "ACTED_IN") for p, m in [*played, *played]] + [(60, 1000, "DIRECTED")]
    found = triangles.partners_and_triangles(
        spark.createDataFrame(nodes, "element_id bigint, label string, name string"), spark.createDataFrame(rels, "src bigint, dst bigint, type string")
    )
    wanted = {i: (len(partners[i]), sum(b in partners[a] for a, b in itertools.combinations(partners[i], 2))) for i in range(62)}
    assert {r.element_id: (r.partners, r.triangles) for r in found.collect()} == wanted


@pytest.mark.parametrize("large_cast", [0, 5, 12])
def test_triangles_across_several_large_casts(spark, large_cast):
    rng = random.Random(large_cast)
    played = {(rng.randrange(50), 1000 + m) for m in range(30) for _ in range(rng.choice([2, 3, 5, 9, 16]))}
    partners = {p: {q for q, m in played if (p, m) in played and q != p} for p in range(50)}
    nodes = [(i, "Person", "n") for i in range(50)] + [(1000 + m, "Movie", None) for m in range(30)]
    found = triangles.partners_and_triangles(
        spark.createDataFrame(nodes, "element_id bigint, label string, name string"),
        spark.createDataFrame([(p, m, "ACTED_IN") for p, m in played], "src bigint, dst bigint, type string"), large_cast,
    )
    wanted = {i: (len(partners[i]), sum(b in partners[a] for a, b in itertools.combinations(partners[i], 2))) for i in range(50)}
    assert {r.element_id: (r.partners, r.triangles) for r in found.collect()} == wanted


def test_triangles_of_a_cast_too_large_for_pairs(spark):
    n = 200_000  # all in movie -1, and each two neighbours with one outsider in a movie of their own
    people = spark.range(n + n // 2).selectExpr("id as element_id", "'Person' as label", "'n' as name")
    nodes = people.union(spark.range(-1 - n // 2, 0).selectExpr("id", "'Movie'", "null"))
    rels = spark.range(n).selectExpr("id as src", "-1L as dst").union(spark.range(n).selectExpr("id", "-2 - id div 2"))
    rels = rels.union(spark.range(n // 2).selectExpr(f"id + {n}", "-2 - id")).selectExpr("src", "dst", "'ACTED_IN' as type")
    found = triangles.partners_and_triangles(nodes, rels).groupBy("partners", "triangles").count().collect()
    assert {tuple(r) for r in found} == {(n, (n - 1) * (n - 2) // 2 + 1, n), (2, 1, n // 2)}


def test_sketches_stay_near_exact_counts(spark, sf_mid):
    months = defaultdict(set)
    for customer, day in duckdb_rows(sf_mid, "SELECT customer_id, date_trunc('month', order_date)::DATE FROM order_headers WHERE order_date IS NOT NULL"):
        months[day].add(customer)
    found = sales.customers_by_span(spark, sf_mid).collect()
    count = (max(months).year - min(months).year) * 12 + max(months).month - min(months).month + 1
    assert len(found) == count * (count + 1) // 2
    for r in found:
        exact = len(set().union(*(c for m, c in months.items() if r.from_month <= m <= r.to_month)))
        assert abs(r.customers - exact) <= 0.05 * exact


def test_sketches_of_many_customers_empty_months_and_no_orders(spark, tmp_path):
    orders = spark.range(300_000).selectExpr("id as customer_id", "timestamp_ntz'2024-01-05' as order_date")
    orders = orders.union(orders.selectExpr("customer_id + 200000", "timestamp_ntz'2024-03-05'"))
    stored = sketches.monthly_sketches(orders, str(tmp_path / "months"))
    assert stored.selectExpr("max(octet_length(customers))").first()[0] < 20_000
    found = {(r.from_month.month, r.to_month.month): r.customers for r in sketches.customers_in_spans(stored).collect()}
    exact = {(1, 1): 300_000, (1, 2): 300_000, (1, 3): 500_000, (2, 2): 0, (2, 3): 300_000, (3, 3): 300_000}
    assert found.keys() == exact.keys() and all(abs(found[s] - n) <= 0.05 * n for s, n in exact.items())
    assert sketches.customer_spans(orders.limit(0)).count() == 0


def test_stock_goes_to_the_oldest_orders(spark):
    t = [dt.datetime(2024, 1, d, h) for d in (1, 2) for h in (8, 9)]
    headers = [(1, 1, t[3], None), (2, 1, t[0], None), (3, 4, t[0], None), (4, 1, t[1], t[2]), (5, 1, t[1], dt.datetime(2026, 1, 1)), (2, 1, t[0], None)]
    details = [(10, 1, 7, 5), (11, 2, 7, 4), (12, 3, 7, 9), (13, 4, 7, 9), (14, 5, 7, 3), (15, 5, 7, 2), (16, 5, 8, 1), (17, 5, 9, 1), (18, 5, 7, 0), (11, 2, 7, 4)]
    stock = spark.createDataFrame([(7, 8), (8, -3)], "product_id bigint, qty int")
    found = fulfilment.allocate_stock(
        stock, spark.createDataFrame(headers, "order_id bigint, status int, order_date timestamp_ntz, ship_date timestamp_ntz"),
        spark.createDataFrame(details, "detail_id bigint, order_id bigint, product_id bigint, order_qty int"), dt.datetime(2025, 1, 1),
    )
    assert {r.detail_id: (r.requested, r.allocated, r.backordered) for r in found.collect()} == {
        11: (4, 4, 0), 14: (3, 3, 0), 15: (2, 1, 1), 10: (5, 0, 5), 16: (1, 0, 1), 17: (1, 0, 1),
    }
