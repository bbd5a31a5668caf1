"""Hand-worked answers for odd reader documents, repeated pay and years without revenue.
All documents and amounts are made up for the test."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions.json_fields import is_json_object, json_field_type, json_text_fields
from tessera.operators import finance, library, reports


def test_one_strict_parser_decides_what_an_object_is(spark):
    docs = [
        ('{"name":"A","phone":12345678.9}', True, "12345678.9"),
        ('{"phone":0.00001}', True, "0.00001"),
        (' {"phone":"1"} ', True, "1"),
        ('{"phone":null}', True, None),
        ("{}", True, None),
        ('{"name":"A","phone":"1"} junk', False, None),
        ('{"phone":"1"}, {"phone":"2"}', False, None),
        ("{'phone':'1'}", False, None),
        ('{"phone":"1","phone":"2"}', False, None),
        ("[1]", False, None),
        ("", False, None),
        (None, False, None),
    ]
    frame = spark.createDataFrame([(i, d) for i, (d, _, _) in enumerate(docs)], "i int, doc string")
    found = frame.select("i", is_json_object("doc"), json_text_fields("doc", ["phone"])["phone"], json_field_type("doc", "phone")).collect()
    assert [(r[1], r[2]) for r in sorted(found)] == [(o, t) for _, o, t in docs]


def test_repeated_pay_counts_once(spark):
    kind = "id long, employee_id long, year int, month int, gross decimal(19,4), net decimal(19,4)"
    rows = [(1, 7, 2024, 6, Decimal(100), Decimal(80)), (2, 7, 2024, 6, Decimal(100), Decimal(80)), (3, 8, 2024, 6, Decimal(50), Decimal(45)), (4, 8, 2024, 5, Decimal(50), Decimal(45))]
    staff = spark.createDataFrame([(7, "shop"), (8, "shop")], "employee_id long, department string")
    found = finance.department_totals(spark.createDataFrame(rows, kind), staff, 2024, 6).collect()
    assert [tuple(r) for r in found] == [("shop", 2, Decimal(150), Decimal(25), Decimal(125))]


def test_a_year_without_revenue_has_no_shares(spark):
    details = spark.createDataFrame(
        [(1, 1, 1, 2, Decimal(5), Decimal(1)), (2, 2, 1, 2, Decimal(5), Decimal(0))],
        "detail_id long, order_id long, product_id long, order_qty int, unit_price decimal(19,4), unit_price_discount decimal(19,4)",
    )
    headers = spark.createDataFrame([(1, datetime.datetime(2023, 5, 2)), (2, datetime.datetime(2024, 5, 2))], "order_id long, order_date timestamp")
    products = spark.createDataFrame([(1, 3, None)], "product_id long, category_id int, parent_category_id int")
    function = next(f for name, f in vars(reports).items() if callable(f) and "category" in name and "month" in name)
    found = {r.month.year: (r.revenue, r.year_share) for r in function(headers, details, products).collect()}
    assert found == {2023: (0, None), 2024: (10, 1.0)}


def test_an_empty_reader_table_has_no_failures(spark):
    readers = spark.createDataFrame([], "reader_id long, doc string, received_at timestamp")
    assert {r.failing for r in library.reader_quality_report(readers).collect()} == {0}
