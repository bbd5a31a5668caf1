"""Pricing and payroll jobs: SQL checks, small hand-made cases and guards."""

from __future__ import annotations

import decimal

import pytest

from tessera.operators import finance
from tessera.plans import finance as plans
from tests.oracle import assert_same_rows, duckdb_rows

D = decimal.Decimal

CASES = [
    (plans.repriced_prices, plans.REPRICE_SQL),
    (plans.unrated_prices, plans.UNRATED_PRICES_SQL),
    (plans.prices_with_rates, plans.PRICES_WITH_RATES_SQL),
    (plans.payroll_reference_audit, plans.FOREIGN_KEY_AUDIT_SQL),
    (plans.gross_year_to_date, plans.YEAR_TO_DATE_SQL),
    (plans.unpayable_employees, plans.PAYROLL_EXCEPTIONS_SQL),
    (plans.june_payroll, plans.PAYROLL_MONTH_SQL),
    (plans.payroll_june_to_december, plans.PAYROLL_YEAR_SQL),
    (plans.department_payroll_summary, plans.DEPARTMENT_PAYROLL_SQL),
    (plans.yearly_tax_settlement, plans.TAX_SETTLEMENT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid).collect(), duckdb_rows(sf_mid, sql))


DIFFERENT_BASES_SQL = """
SELECT COUNT(*) FROM (SELECT product_id FROM price_list WHERE currency = 'PLN'
                      GROUP BY product_id HAVING COUNT(DISTINCT amount) > 1) t
WHERE product_id IN (SELECT product_id FROM price_list p JOIN currency_rates r USING (currency)
                     WHERE p.currency <> 'PLN')
"""


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_on_odd_rows(spark, odd_dir, job, sql):
    if job is plans.repriced_prices and duckdb_rows(odd_dir, DIFFERENT_BASES_SQL)[0][0]:
        with pytest.raises(finance.RepriceRefused):
            job(spark, odd_dir)
        return
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql))


def _prices(spark, rows):
    return spark.createDataFrame(
        [(i, c, D(a)) for i, c, a in rows], "product_id bigint, currency string, amount decimal(19,4)"
    )


RATES = [("PLN", "1"), ("EUR", "4.20"), ("USD", "3.70"), ("RUB", "0.05")]


def test_reprice_small_case_and_idempotence(spark):
    prices = _prices(spark, [(1, "PLN", "930"), (1, "EUR", "77"), (2, "PLN", "1250.50"),
                             (2, "USD", "9"), (3, "PLN", "64"), (3, "RUB", "1")])
    rates = spark.createDataFrame([(c, D(r)) for c, r in RATES], "currency string, pln decimal(19,4)")
    out = {(r.product_id, r.currency): (r.amount, r.outcome) for r in finance.reprice_currencies(prices, rates).collect()}
    assert out[(1, "EUR")] == (D("221.4285"), "repriced")
    assert out[(2, "USD")] == (D("337.9729"), "repriced")
    assert out[(3, "RUB")] == (D("1280.0000"), "repriced")
    no_rub = rates.where("currency <> 'RUB'")
    second = finance.reprice_currencies(prices, no_rub)
    assert {(r.product_id, r.currency): r.outcome for r in second.collect()}[(3, "RUB")] == "dropped"
    kept = second.where("outcome <> 'dropped'").drop("outcome")
    again = finance.reprice_currencies(kept, no_rub).drop("outcome")
    assert sorted(again.collect()) == sorted(kept.collect())


@pytest.mark.parametrize("rows,rates", [
    ([(1, "EUR", "10")], RATES),                                  # no base price
    ([(1, "PLN", "5"), (1, "PLN", "6"), (1, "EUR", "10")], RATES),  # two base prices
    ([(1, "PLN", "5"), (1, "EUR", "10")], [("EUR", "0")]),          # zero rate
])
def test_reprice_refuses(spark, rows, rates):
    r = spark.createDataFrame([(c, D(x)) for c, x in rates], "currency string, pln decimal(19,4)")
    with pytest.raises(finance.RepriceRefused):
        finance.reprice_currencies(_prices(spark, rows), r)


def test_equal_base_prices_count_once(spark):
    rates = spark.createDataFrame([(c, D(r)) for c, r in RATES], "currency string, pln decimal(19,4)")
    prices = _prices(spark, [(1, "PLN", "84"), (1, "PLN", "84"), (1, "EUR", "1"), (1, "EUR", "1")])
    found = sorted((r.currency, r.amount, r.outcome) for r in finance.reprice_currencies(prices, rates).collect())
    assert found == [("EUR", D("20"), "repriced")] * 2 + [("PLN", D("84"), "kept")] * 2


def test_payroll_small_case(spark):
    employees = spark.createDataFrame([(7, D("3100")), (8, D("410000"))], "employee_id bigint, gross decimal(19,4)")
    history = [
        (20, 7, 2021, 1, D("4150"), D("5000")), (21, 7, 2021, 2, None, None), (22, 7, 2021, 3, None, None),
        (23, 8, 2021, 1, None, D("20000")), (24, 8, 2021, 3, None, None),  # February is missing
    ]
    history = spark.createDataFrame(history, "id bigint, employee_id bigint, year int, month int, net decimal(19,4), gross decimal(19,4)")
    logged = []
    for month in (2, 3):
        history, exceptions = finance.payroll_month(employees, history, 2021, month)
        history = spark.createDataFrame(history.collect(), history.schema)
        logged += [tuple(r) for r in exceptions.collect()]
    rows = {r.id: (r.net, r.gross) for r in history.collect()}
    assert rows[20] == (D("4150"), D("5000"))
    assert rows[21] == rows[22] == (D("2573"), D("3100"))  # 17 % tax
    assert rows[24] == (None, None)
    assert logged == [(8, 3, 2021)]
