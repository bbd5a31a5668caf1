"""Fines, the book catalogue, stock turnover and tax settlement on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from tessera.operators import finance, library


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_fines_end_with_the_first_return_or_the_given_date(spark):
    loans = [
        (1, 7, day("2024-01-01"), 10),  # back on 01-16: 5 days over
        (1, 7, day("2024-01-01"), 10),  # a copy
        (2, 7, day("2024-01-20"), 10),  # still out on 02-01: 2 days over
        (3, 8, day("2024-01-01"), 15),  # back on the due date
        (4, 9, day("2024-01-01"), None),
        (5, 9, day("2024-03-01"), 1),  # after the given date
    ]
    returns = [(1, day("2024-01-20")), (1, day("2024-01-16")), (2, day("2024-02-10")), (3, day("2024-01-16")), (99, day("2024-01-02"))]
    found = library.overdue_fines(
        spark.createDataFrame(loans, "loan_id long, reader_id long, loan_date date, days int"),
        spark.createDataFrame(returns, "loan_id long, returned_on date"), day("2024-02-01"), Decimal("0.50"),
    )
    assert [tuple(r) for r in found.collect()] == [(7, 2, 7, Decimal("3.5000"))]


def test_catalogue_takes_each_value_from_the_newest_loan_that_has_it(spark):
    def copy(copy_id, mark, isbn, title, year):
        return (copy_id, mark, (isbn, title, None, year, None, None))

    rows = [
        (1, 5, copy(10, "A1", "x", "Old", 1990), day("2024-01-01"), 3),
        (2, 5, copy(11, "B1", "x", "New", None), day("2024-02-01"), 3),
        (2, 5, copy(11, "B1", "x", "New", None), day("2024-02-01"), 3),
        (3, 6, copy(10, None, None, "lost", 1), day("2024-03-01"), 3),
        (4, 6, None, day("2024-03-01"), None),
    ]
    book = "struct<isbn string, title string, author string, year bigint, price double, lent_last_month boolean>"
    schema = f"loan_id long, reader_id long, copy struct<copy_id bigint, shelf_mark string, book {book}>, loan_date date, days int"
    books, copies, loans = library.catalogue(spark.createDataFrame(rows, schema))
    assert [tuple(r) for r in books.collect()] == [("x", "New", None, 1990, None, None, 2, 2)]
    assert sorted(tuple(r) for r in copies.collect()) == [(10, "A1", "x"), (11, "B1", "x")]
    assert sorted(r.loan_id for r in loans.collect()) == [1, 2, 3, 4]


def _log(spark, rows):
    rows = [(i, t, dt.datetime.fromisoformat(at), op, k, q) for i, (t, at, op, k, q) in enumerate(rows)]
    return spark.createDataFrame(rows, "seq long, txn_id long, logged_at timestamp_ntz, op string, k long, v int")


def test_tax_is_settled_on_the_whole_year(spark):
    rows = [(1, 2023, "100000", "83000"), (1, 2023, "50000", "41500"), (2, 2023, "1000", "800"), (2, 2024, "1000", None)]
    history = spark.createDataFrame([(e, y, Decimal(g), n and Decimal(n)) for e, y, g, n in rows], "employee_id long, year int, gross decimal(19,4), net decimal(19,4)")
    found = {(r.employee_id, r.year): tuple(r)[2:] for r in finance.settle_tax(history).collect()}
    assert found == {
        (1, 2023): (True, 150000, 25500, 30000, -4500),
        (2, 2023): (True, 1000, 200, 170, 30),
        (2, 2024): (False, None, None, None, None),
    }
