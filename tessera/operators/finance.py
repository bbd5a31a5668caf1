"""Currency repricing and payroll as set operations over whole tables.

Each job is a few joins and one aggregate over whole tables, never a loop over
rows.  Guards that must stop a job run as small aggregate actions before
anything is written.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.scalars import money_quotient


class RepriceRefused(RuntimeError):
    """A price to reprice has no base price, contradictory ones, or a zero rate."""


def price_with_rate(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Each price row with ``pln_rate``, the rate of its currency (exact match), NULL
    when the currency has none.  Rates hold one row per currency."""
    return prices.join(
        rates.select("currency", F.col("pln").alias("pln_rate")), "currency", "left"
    )


def prices_without_rate(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Price rows whose currency is not a rate's currency (compared exactly)."""
    return prices.join(rates.select("currency"), "currency", "left_anti")


def reprice_currencies(prices: DataFrame, rates: DataFrame, base: str = "PLN") -> DataFrame:
    """Reprice every foreign-currency price from its product's base price.

    One row per price row with ``outcome``: base-currency rows are ``'kept'``; rows
    whose currency has no rate are ``'dropped'`` with their old amount; the rest are
    ``'repriced'`` to base amount / rate, truncated to 4 places.  Raises
    :class:`RepriceRefused` before returning when a row to reprice has no base price,
    base prices that differ, or a zero rate; equal ones count as one.  Running it again on the kept and repriced rows
    changes nothing.
    """
    base_prices = (
        prices.where(F.col("currency") == base)
        .groupBy("product_id")
        .agg(F.min("amount").alias("_base_amount"), F.max("amount").alias("_highest"))
    )
    rated = price_with_rate(prices, rates).join(base_prices, "product_id", "left")
    to_reprice = (F.col("currency") != base) & F.col("pln_rate").isNotNull()
    problems = rated.where(to_reprice).agg(
        F.count_if(~F.coalesce(F.col("_base_amount") == F.col("_highest"), F.lit(False))).alias("bad_base"),
        F.count_if(F.col("pln_rate") == 0).alias("zero_rate"),
    ).first()
    if problems["bad_base"] or problems["zero_rate"]:
        raise RepriceRefused(
            f"{problems['bad_base']} prices lack a single base price, "
            f"{problems['zero_rate']} have a zero rate; nothing repriced"
        )
    outcome = (
        F.when(F.col("currency") == base, F.lit("kept"))
        .when(F.col("pln_rate").isNull(), F.lit("dropped"))
        .otherwise(F.lit("repriced"))
    )
    amount = F.when(
        outcome == "repriced", money_quotient(F.col("_base_amount"), F.col("pln_rate"))
    ).otherwise(F.col("amount"))
    return rated.select(
        "product_id",
        "currency",
        amount.cast("decimal(19,4)").alias("amount"),
        outcome.alias("outcome"),
    )


def year_to_date(employees: DataFrame, history: DataFrame, year: int, month: int) -> DataFrame:
    """Per employee: ``earlier_gross``, the non-NULL gross of their history rows in
    ``year`` before ``month`` (0 when none), and ``earlier_rows``, how many such rows
    there are (repeats and NULL gross count).  History of unknown employees is
    ignored."""
    earlier = (
        history.where((F.col("year") == year) & (F.col("month") < month))
        .groupBy("employee_id")
        .agg(F.sum("gross").alias("_gross"), F.count(F.lit(1)).alias("_rows"))
    )
    return employees.select("employee_id").join(earlier, "employee_id", "left").select(
        "employee_id",
        F.coalesce("_gross", F.lit(0)).cast("decimal(29,4)").alias("earlier_gross"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("earlier_rows"),
    )


def payroll_exceptions(employees: DataFrame, history: DataFrame, year: int, month: int) -> DataFrame:
    """Employees whose count of earlier rows in the year is not ``month - 1``, as
    ``(employee_id, month, year)``; they cannot be paid for the month."""
    return (
        year_to_date(employees, history, year, month)
        .where(F.col("earlier_rows") != month - 1)
        .select("employee_id", F.lit(month).alias("month"), F.lit(year).alias("year"))
    )


def monthly_tax(gross: Column, ytd: Column, threshold, base_tax, low_rate, high_rate) -> Column:
    """Progressive tax of one month: ``low_rate * gross`` while the year's gross
    ``ytd`` stays within ``threshold``, else ``base_tax + high_rate * (ytd -
    threshold)``; rounded half up to 4 places."""
    def dec(v):
        return F.lit(decimal.Decimal(str(v)))

    tax = F.when(ytd <= dec(threshold), dec(low_rate) * gross).otherwise(
        dec(base_tax) + dec(high_rate) * (ytd - dec(threshold))
    )
    return F.round(tax, 4).cast("decimal(19,4)")


def payroll_month(
    employees: DataFrame,
    history: DataFrame,
    year: int,
    month: int,
    threshold=120000,
    base_tax=20400,
    low_rate="0.17",
    high_rate="0.32",
) -> tuple[DataFrame, DataFrame]:
    """Pay ``month`` of ``year``: returns ``(history, exceptions)``.

    Employees listed by :func:`payroll_exceptions` get nothing.  For the others, with
    ``g`` their current gross and ``ytd`` = earlier gross + ``g``, every history row
    of that employee and month gets ``gross = g`` and ``net = g - tax``
    (:func:`monthly_tax`); a NULL ``g`` sets both NULL.  Employees with no row for
    the month get nothing and are not logged.  Net pay may be negative.
    """
    ytd = year_to_date(employees, history, year, month)
    payable = (
        ytd.where(F.col("earlier_rows") == month - 1)
        .join(employees.select("employee_id", F.col("gross").alias("_g")), "employee_id")
        .select(
            "employee_id",
            F.col("_g").cast("decimal(19,4)").alias("_g"),
            monthly_tax(
                F.col("_g"), F.col("earlier_gross") + F.col("_g"),
                threshold, base_tax, low_rate, high_rate,
            ).alias("_tax"),
            F.lit(True).alias("_paid"),
        )
    )
    # Only the month's rows meet the pay table; all other rows pass through unshuffled.
    this_month = F.coalesce((F.col("year") == year) & (F.col("month") == month), F.lit(False))
    columns = ["id", "employee_id", "year", "month", "net", "gross"]
    others = history.where(~this_month).select(*columns)
    paid = F.coalesce(F.col("_paid"), F.lit(False))
    month_rows = history.where(this_month).join(payable, "employee_id", "left").select(
        "id",
        "employee_id",
        "year",
        "month",
        F.when(paid, (F.col("_g") - F.col("_tax")).cast("decimal(19,4)")).otherwise(F.col("net")).alias("net"),
        F.when(paid, F.col("_g")).otherwise(F.col("gross")).alias("gross"),
    )
    updated = others.unionByName(month_rows)
    exceptions = ytd.where(F.col("earlier_rows") != month - 1).select(
        "employee_id", F.lit(month).alias("month"), F.lit(year).alias("year")
    )
    return updated, exceptions


def department_totals(history: DataFrame, employees: DataFrame, year: int, month: int) -> DataFrame:
    """Per department: employees with a paid row for the month, and the exact gross,
    tax (gross - net) and net totals of those rows.  Rows with NULL gross are not
    paid, and of an employee's repeated rows for the month only that with the smallest
    id counts; history of unknown employees is left out."""
    paid = history.where(
        (F.col("year") == year) & (F.col("month") == month) & F.col("gross").isNotNull()
    )
    paid = paid.groupBy("employee_id").agg(F.min(F.struct("id", "gross", "net")).alias("pay")).select("employee_id", "pay.*")
    return (
        paid.join(employees.select("employee_id", "department"), "employee_id")
        .groupBy("department")
        .agg(
            F.count("*").alias("employees_paid"),
            F.sum("gross").cast("decimal(29,4)").alias("gross"),
            F.sum(F.col("gross") - F.col("net")).cast("decimal(29,4)").alias("tax"),
            F.sum("net").cast("decimal(29,4)").alias("net"),
        )
    )


def settle_tax(history: DataFrame) -> DataFrame:
    """Per employee and year, tax due on the whole year's gross against tax withheld.

    ``balance`` is positive for a refund and negative for tax still owed.  A year with an
    unpaid month, NULL gross or net, is not ``settled`` and has no amounts.  A month that
    is recorded twice counts twice, as it does when payroll adds up earlier months.
    """
    totals = history.groupBy("employee_id", "year").agg(
        (F.count_if(F.col("gross").isNull() | F.col("net").isNull()) == 0).alias("settled"),
        F.sum("gross").cast("decimal(29,4)").alias("_gross"),
        F.sum(F.col("gross") - F.col("net")).cast("decimal(29,4)").alias("_withheld"),
    )
    due = F.expr("cast(round(if(_gross <= 120000, 0.17 * _gross, 20400 + 0.32 * (_gross - 120000)), 4) as decimal(29,4))")
    amounts = {"gross": F.col("_gross"), "withheld": F.col("_withheld"), "tax_due": due, "balance": (F.col("_withheld") - due).cast("decimal(29,4)")}
    return totals.select("employee_id", "year", "settled", *[F.when(F.col("settled"), a).alias(name) for name, a in amounts.items()])
