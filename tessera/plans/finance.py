"""Pricing and payroll jobs over price_list, currency_rates, employees and
salary_history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import finance, quality
from tessera.session import fresh_dir, read_table
from tessera.sources import tables

# Payroll period of the single-month jobs, and the months run in order by the year job.
PAYROLL_YEAR = 2024
PAYROLL_MONTH = 6
PAYROLL_MONTHS = range(6, 13)


def _prices(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "price_list"), read_table(spark, tables_dir, "currency_rates")


def repriced_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reprice foreign prices from PLN prices; write the kept and repriced rows as the
    new price table and the dropped rows to a log, and return every row's outcome."""
    prices, rates = _prices(spark, tables_dir)
    result = finance.reprice_currencies(prices.select("product_id", "currency", "amount"), rates)
    folder = fresh_dir(spark, "price_list")
    staged = result.checkpoint(eager=True)
    staged.where(F.col("outcome") != "dropped").drop("outcome").write.parquet(f"{folder}/prices")
    staged.where(F.col("outcome") == "dropped").write.parquet(f"{folder}/dropped")
    return staged


REPRICE_SQL = """
SELECT p.product_id, p.currency,
       CASE WHEN p.currency = 'PLN' THEN p.amount
            WHEN r.pln IS NULL THEN p.amount
            ELSE CAST(trunc(CAST(b.amount AS DECIMAL(38,4)) * 10000 / r.pln) / 10000 AS DECIMAL(19,4)) END AS amount,
       CASE WHEN p.currency = 'PLN' THEN 'kept' WHEN r.pln IS NULL THEN 'dropped' ELSE 'repriced' END AS outcome
FROM price_list p
LEFT JOIN currency_rates r ON p.currency = r.currency
LEFT JOIN (SELECT DISTINCT product_id, amount FROM price_list WHERE currency = 'PLN') b ON b.product_id = p.product_id
"""


def unrated_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows whose currency has no rate."""
    prices, rates = _prices(spark, tables_dir)
    return finance.prices_without_rate(prices, rates).select("product_id", "currency", "amount")


UNRATED_PRICES_SQL = """
SELECT product_id, currency, amount FROM price_list
WHERE currency NOT IN (SELECT currency FROM currency_rates)
"""


def prices_with_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price row with its currency's rate, NULL when absent."""
    prices, rates = _prices(spark, tables_dir)
    return finance.price_with_rate(prices, rates).select("product_id", "currency", "amount", "pln_rate")


PRICES_WITH_RATES_SQL = """
SELECT p.product_id, p.currency, p.amount, r.pln AS pln_rate
FROM price_list p LEFT JOIN currency_rates r ON p.currency = r.currency
"""


def payroll_reference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary rows of unknown employees and prices in currencies with no rate."""
    prices, rates = _prices(spark, tables_dir)
    history = read_table(spark, tables_dir, "salary_history")
    employees = read_table(spark, tables_dir, "employees")
    return quality.foreign_key_audit(
        history, "employee_id", employees, "employee_id", "salary_history.employee_id"
    ).unionByName(
        quality.foreign_key_audit(prices, "currency", rates, "currency", "price_list.currency")
    )


FOREIGN_KEY_AUDIT_SQL = """
SELECT 'salary_history.employee_id' AS "check", CAST(employee_id AS VARCHAR) AS value, COUNT(*) AS "rows"
FROM salary_history WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
GROUP BY employee_id
UNION ALL
SELECT 'price_list.currency', currency, COUNT(*) FROM price_list
WHERE currency IS NOT NULL AND currency NOT IN (SELECT currency FROM currency_rates) GROUP BY currency
"""


def _payroll_inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "salary_history")


def gross_year_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross already paid and rows recorded before June 2024, per employee."""
    return finance.year_to_date(*_payroll_inputs(spark, tables_dir), PAYROLL_YEAR, PAYROLL_MONTH)


def _ytd_sql(year: int, month: int) -> str:
    return f"""
SELECT e.employee_id, CAST(COALESCE(SUM(h.gross), 0) AS DECIMAL(29,4)) AS earlier_gross,
       COUNT(h.id) AS earlier_rows
FROM employees e LEFT JOIN salary_history h
  ON h.employee_id = e.employee_id AND h.year = {year} AND h.month < {month}
GROUP BY e.employee_id
"""


YEAR_TO_DATE_SQL = _ytd_sql(PAYROLL_YEAR, PAYROLL_MONTH)


def unpayable_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose earlier months of 2024 are incomplete for the June run."""
    return finance.payroll_exceptions(*_payroll_inputs(spark, tables_dir), PAYROLL_YEAR, PAYROLL_MONTH)


PAYROLL_EXCEPTIONS_SQL = f"""
SELECT employee_id, {PAYROLL_MONTH} AS month, {PAYROLL_YEAR} AS year
FROM ({YEAR_TO_DATE_SQL}) y WHERE earlier_rows <> {PAYROLL_MONTH - 1}
"""


def _payroll_sql(year: int, month: int, history: str) -> str:
    return f"""
WITH y AS (
  SELECT e.employee_id, e.gross AS g, COALESCE(SUM(h.gross), 0) AS eg, COUNT(h.id) AS n
  FROM employees e LEFT JOIN {history} h
    ON h.employee_id = e.employee_id AND h.year = {year} AND h.month < {month}
  GROUP BY e.employee_id, e.gross),
p AS (
  SELECT employee_id, g,
         CAST(ROUND(CASE WHEN eg + g <= 120000 THEN 0.17 * g
                         ELSE 20400 + 0.32 * (eg + g - 120000) END, 4) AS DECIMAL(19,4)) AS tax
  FROM y WHERE n = {month - 1})
SELECT h.id, h.employee_id, h.year, h.month,
       CASE WHEN p.employee_id IS NOT NULL AND h.year = {year} AND h.month = {month}
            THEN CAST(p.g - p.tax AS DECIMAL(19,4)) ELSE h.net END AS net,
       CASE WHEN p.employee_id IS NOT NULL AND h.year = {year} AND h.month = {month}
            THEN p.g ELSE h.gross END AS gross
FROM {history} h LEFT JOIN p ON p.employee_id = h.employee_id
"""


def june_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay June 2024: write the updated salary history and the exceptions."""
    employees, history = _payroll_inputs(spark, tables_dir)
    updated, exceptions = finance.payroll_month(employees, history, PAYROLL_YEAR, PAYROLL_MONTH)
    folder = fresh_dir(spark, "payroll")
    exceptions.write.parquet(f"{folder}/exceptions")
    return tables.write_table(updated, f"{folder}/salary_history")


PAYROLL_MONTH_SQL = _payroll_sql(PAYROLL_YEAR, PAYROLL_MONTH, "salary_history")


def payroll_june_to_december(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay June to December 2024 in order.

    Only the 2024 rows can change, so the history is split by year once: other
    years pass through untouched, and the 2024 rows are written to a new folder
    after every month.  The next month reads that folder, which also cuts the
    plan's lineage.  The other years are written beside them, so after every month the
    folder holds the whole history.  Exceptions are appended per month."""
    employees, history = _payroll_inputs(spark, tables_dir)
    folder = fresh_dir(spark, "payroll")
    in_year = F.coalesce(F.col("year") == PAYROLL_YEAR, F.lit(False))
    other_years = tables.write_table(history.where(~in_year), f"{folder}/salary_history_other_years")
    year_rows = history.where(in_year)
    for month in PAYROLL_MONTHS:
        year_rows, exceptions = finance.payroll_month(employees, year_rows, PAYROLL_YEAR, month)
        exceptions.write.mode("append").parquet(f"{folder}/exceptions")
        year_rows = tables.write_table(year_rows, f"{folder}/salary_history_{PAYROLL_YEAR}/after_month_{month}")
    return other_years.unionByName(year_rows)


def _payroll_year_sql() -> str:
    sql = "salary_history"
    for month in PAYROLL_MONTHS:
        sql = f"({_payroll_sql(PAYROLL_YEAR, month, sql)})"
    return f"SELECT * FROM {sql} final"


PAYROLL_YEAR_SQL = _payroll_year_sql()


def department_payroll_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the June 2024 run: per department, how many employees were paid for
    June and their gross, tax and net totals."""
    employees, history = _payroll_inputs(spark, tables_dir)
    updated, _ = finance.payroll_month(employees, history, PAYROLL_YEAR, PAYROLL_MONTH)
    return finance.department_totals(updated, employees, PAYROLL_YEAR, PAYROLL_MONTH)


DEPARTMENT_PAYROLL_SQL = f"""
SELECT e.department, COUNT(*) AS employees_paid,
       CAST(SUM(h.gross) AS DECIMAL(29,4)) AS gross, CAST(SUM(h.gross - h.net) AS DECIMAL(29,4)) AS tax,
       CAST(SUM(h.net) AS DECIMAL(29,4)) AS net
FROM (SELECT DISTINCT ON (employee_id) * FROM ({PAYROLL_MONTH_SQL}) p
      WHERE year = {PAYROLL_YEAR} AND month = {PAYROLL_MONTH} AND gross IS NOT NULL ORDER BY employee_id, id) h
JOIN employees e ON e.employee_id = h.employee_id
GROUP BY e.department
"""


def yearly_tax_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle every employee's tax by year once 2024 is paid.  Writes the settlements, and
    beside them the employees and years that cannot be settled yet."""
    folder = fresh_dir(spark, "settlement")
    settled = tables.write_table(finance.settle_tax(payroll_june_to_december(spark, tables_dir)), f"{folder}/settlements")
    settled.where(~F.col("settled")).select("employee_id", "year").write.parquet(f"{folder}/unsettled")
    return settled


TAX_SETTLEMENT_SQL = f"""
SELECT employee_id, year, settled, CASE WHEN settled THEN g END AS gross, CASE WHEN settled THEN w END AS withheld,
       CASE WHEN settled THEN due END AS tax_due, CASE WHEN settled THEN w - due END AS balance
FROM (SELECT *, CAST(ROUND(CASE WHEN g <= 120000 THEN 0.17 * g ELSE 20400 + 0.32 * (g - 120000) END, 4) AS DECIMAL(29,4)) AS due
      FROM (SELECT employee_id, year, COUNT(*) = COUNT(gross - net) AS settled,
                   CAST(SUM(gross) AS DECIMAL(29,4)) AS g, CAST(SUM(gross - net) AS DECIMAL(29,4)) AS w
            FROM ({PAYROLL_YEAR_SQL}) h GROUP BY employee_id, year) t) u
"""
