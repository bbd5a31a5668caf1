"""Chains between actors, companion products, merged readers, values as of a time and
category totals: against SQL on whole tables, and against plain Python on small rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators import baskets, categories, reader_merge, separation, timelines
from tessera.plans import graph, library, sales
from tessera.session import read_table
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (sales.companion_products, sales.COMPANION_PRODUCTS_SQL),
    (sales.stock_at_order_time, sales.STOCK_AT_ORDER_SQL),
    (sales.category_tree_totals, sales.CATEGORY_TOTALS_SQL),
    (sales.revenue_cube, sales.REVENUE_CUBE_SQL),
    (library.merged_readers, library.MERGED_READERS_SQL),
    (library.copies_lent_twice, library.COPIES_LENT_TWICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    found = job(spark, sf_mid).collect()
    assert found
    assert_same_rows(found, duckdb_rows(sf_mid, sql))


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] is not library.merged_readers], ids=lambda x: getattr(x, "__name__", ""))
def test_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql))


def _steps(people: list[int], played: set[tuple[int, int]]) -> dict[int, int | None]:
    movies, casts = defaultdict(set), defaultdict(set)
    for person, movie in played:
        movies[person].add(movie)
        casts[movie].add(person)
    start = min(people, key=lambda p: (-len(movies[p]), p))
    steps, ring = {start: 0}, [start]
    while ring:
        ring = [p for p in {p for a in ring for m in movies[a] for p in casts[m]} if p not in steps]
        steps |= dict.fromkeys(ring, max(steps.values()) + 1)
    return {p: steps.get(p) for p in people}


def test_separation_equals_plain_search(spark, sf_mid):
    rows = read_table(spark, sf_mid, "movie_graph").collect()
    label = {r.element_id: r.label for r in rows if r.kind == "node"}
    acted = {(r.src, r.dst) for r in rows if r.type == "ACTED_IN"}
    played = {(a, b) for x, y in acted for a, b in ((x, y), (y, x)) if (label.get(a), label.get(b)) == ("Person", "Movie")}
    found = {r.element_id: r.steps for r in graph.steps_from_busiest_actor(spark, sf_mid).collect()}
    assert found == _steps([i for i, kind in label.items() if kind == "Person"], played)


def test_separation_follows_long_chains_and_circles(spark):
    # Person i and i + 1 share movie 100 + i; the chain closes on itself through person 0.
    links = [(i, 100 + i) for i in range(9)] + [(i + 1, 100 + i) for i in range(8)] + [(0, 108), (0, 150), (50, 160)]
    links += [(i, 170) for i in range(51, 90)] + [(3, 170)]  # one movie holds most people
    people = [*range(9), *range(50, 92)]
    nodes = [(i, "Person", f"p{i}") for i in people] + [(m, "Movie", None) for m in sorted({m for _, m in links})]
    rels = [(m, p, "ACTED_IN") if p % 2 else (p, m, "ACTED_IN") for p, m in links] + [(91, 150, "DIRECTED")]
    nodes = spark.createDataFrame(nodes, "element_id bigint, label string, name string")
    found = separation.steps_from_busiest(nodes, spark.createDataFrame(rels, "src bigint, dst bigint, type string")).collect()
    assert {r.element_id: r.steps for r in found} == _steps(people, set(links))
    assert separation.steps_from_busiest(nodes.limit(0), spark.createDataFrame([], "src bigint, dst bigint, type string")).count() == 0


@pytest.mark.parametrize("large_order", [2000, 4, 1])
def test_companions_with_orders_that_hold_most_lines(spark, large_order):
    rng = random.Random(large_order)
    orders = {o: {rng.randrange(40) for _ in range(rng.randrange(1, 6))} for o in range(60)}
    orders |= {100: set(range(0, 60)), 101: set(range(20, 70)), 102: {99}}  # two orders with more than a third of all lines
    lines = [(o, p) for o, products in orders.items() for p in products for _ in range(1 + p % 2)]
    found = baskets.bought_together(spark.createDataFrame(lines, "order_id bigint, product_id bigint"), large_order=large_order).collect()
    common, own = Counter(), Counter()
    for products in orders.values():
        own.update(products)
        common.update((a, b) for a in products for b in products if a != b)
    wanted = set()
    for product in own:
        best = sorted((-n, b) for (a, b), n in common.items() if a == product)[:5]
        wanted |= {(product, rank, b, -n, -n / own[product]) for rank, (n, b) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_companion_pairs_are_spread_over_as_many_tasks_as_they_need(spark):
    lines = spark.range(600).selectExpr("id div 6 as order_id", "id % 6 + id div 60 * 6 as product_id")  # 100 orders of 6
    found = baskets.bought_together(lines, pairs_per_task=30)
    assert {tuple(r) for r in found.collect()} == {
        (p, rank, other, 10, 1.0) for p in range(60) for rank, other in enumerate((o for o in range(p // 6 * 6, p // 6 * 6 + 6) if o != p), 1)
    }
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert [line.rstrip().endswith(", 101") for line in plan.splitlines() if "RepartitionByExpression" in line] == [True] * 3


def test_merge_keeps_newest_values_and_moves_loans(spark):
    day = dt.datetime(2024, 1, 1)
    valid = "90010112349"  # made up; its check digit is worked out below
    valid = valid[:10] + str(sum(int(d) * w for d, w in zip(valid, (9, 7, 3, 1, 9, 7, 3, 1, 9, 7), strict=False)) % 10)
    readers = [
        (5, day, f'{{"pesel": "{valid}", "surname": "Old", "city": "A"}}'),
        (3, day + dt.timedelta(2), f'{{"pesel": "{valid}", "surname": "New", "city": null}}'),
        (7, day + dt.timedelta(1), f'{{"pesel": {valid}, "phone": "1"}}'),
        (8, day, '{"pesel": "123", "surname": "X"}'),
        (9, day, '{"pesel": "123", "surname": "Y"}'),
        (10, day, "not a document"),
    ]
    loans = spark.createDataFrame([(1, 5), (1, 5), (2, 7), (3, 8), (4, 77)], "loan_id bigint, reader_id bigint")
    merged, ids, moved = reader_merge.merge_readers(spark.createDataFrame(readers, "reader_id bigint, received_at timestamp_ntz, doc string"), loans)
    assert {(r.reader_id, r.surname, r.city, r.phone, r.registrations, r.loan_count) for r in merged.collect()} == {
        (3, "New", "A", "1", 3, 2), (8, "X", None, None, 1, 1), (9, "Y", None, None, 1, 0), (10, None, None, None, 1, 0),
    }
    assert {tuple(r) for r in ids.collect()} == {(5, 3), (3, 3), (7, 3), (8, 8), (9, 9), (10, 10)}
    assert sorted(tuple(r) for r in moved.collect()) == [(1, 3), (2, 3), (3, 8), (4, 77)]


def test_stock_at_an_order_ignores_later_commits(spark):
    t = [dt.datetime(2024, 1, d, h) for d in (1, 2, 3) for h in (8, 12)]
    log = [
        (1, "a", t[0], "update", 1, 50), (2, "b", t[0], "update", 1, 60), (3, "b", t[1], "commit", None, None),
        (4, "a", t[3], "commit", None, None),  # commits later, but its change is older
        (5, "c", t[3], "delete", 1, None), (6, "c", t[4], "commit", None, None), (7, "d", t[0], "insert", 2, 9),
    ]
    log = spark.createDataFrame(log, "seq bigint, txn_id string, logged_at timestamp_ntz, op string, product_id bigint, qty int")
    products = spark.createDataFrame([(1, 5)], "product_id bigint, stock_qty int")
    headers = spark.createDataFrame([*enumerate(t), (0, t[0])], "order_id bigint, order_date timestamp_ntz")
    lines = [(10 * o + p, o, p) for o in range(6) for p in (1, 2)]
    details = spark.createDataFrame([*lines, lines[0], (99, 99, 1)], "detail_id bigint, order_id bigint, product_id bigint")
    found = {(r.order_id, r.product_id): r.stock_qty for r in timelines.stock_at_orders(products, log, headers, details).collect()}
    assert found == {(o, 1): q for o, q in enumerate([5, 60, 60, 60, None, None])} | {(o, 2): None for o in range(6)}


def test_double_lendings_count_days(spark):
    def day(n):
        return dt.date(2024, 1, n)

    loans = [(1, 7, day(1)), (2, 7, day(3)), (2, 7, day(3)), (3, 7, day(4)), (4, 8, day(1)), (5, 8, day(5)), (6, None, day(1)), (7, 9, day(28)), (8, 9, day(30))]
    loans = spark.createDataFrame(loans, "loan_id bigint, c bigint, loan_date date").select("loan_id", "loan_date", F.struct(F.col("c").alias("copy_id")).alias("copy"))
    returns = [(1, 1, day(9)), (2, 1, day(6)), (3, 2, day(5)), (4, 3, day(20)), (5, 4, day(5))]
    found = timelines.double_lendings(loans, spark.createDataFrame(returns, "return_id bigint, loan_id bigint, returned_on date"), day(31))
    assert {tuple(r) for r in found.collect()} == {(7, day(3), 3, 3), (9, day(30), 1, 2)}


def test_category_totals_in_deep_trees_and_circles(spark):
    tree = [(1, None), (2, 1), (3, 2), (4, 3), (4, 1), (5, 4), (10, 11), (11, 12), (12, 10)]  # 4 has two parents
    products = spark.createDataFrame([(i, c, f"c{c}", p) for i, (c, p) in enumerate(tree)], "product_id bigint, category_id int, category_name string, parent_category_id int")
    lines = [(i, i, 1, Decimal(10**c if c < 10 else c), Decimal(0)) for i, (c, _) in enumerate(tree)]
    details = spark.createDataFrame([*lines, lines[0], (90, 999, 1, Decimal(5), Decimal(0)), (91, 1, 1, None, Decimal(0))], "detail_id bigint, product_id bigint, order_qty int, unit_price decimal(19,4), unit_price_discount decimal(5,4)")
    found = {r.category_id: int(r.total_revenue) for r in categories.category_totals(products, details).collect()}
    assert found == {1: 121110, 2: 121100, 3: 121000, 4: 120000, 5: 100000, 10: 33, 11: 33, 12: 33}
