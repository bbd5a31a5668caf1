"""Lending-library jobs over reader registrations (JSON documents) and loans."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.json_fields import READER_FIELDS, is_json_object, json_text_fields
from tessera.functions.validators import birth_ok, pesel_ok, surname_ok


def reader_texts(readers: DataFrame, fields=READER_FIELDS) -> DataFrame:
    """Readers with the text of each document field as a column, plus ``is_object``.

    A field's text is its string value or a number's decimal text; a missing field,
    a JSON null or a document that is not an object gives NULL.
    """
    parsed = readers.withColumn("_f", json_text_fields("doc", fields)).withColumn(
        "is_object", is_json_object("doc")
    )
    return parsed.select(
        *[c for c in readers.columns], "is_object", *[F.col(f"_f.{f}").alias(f) for f in fields]
    )


def with_checks(texts: DataFrame) -> DataFrame:
    """Add the three validator flags over the text columns of :func:`reader_texts`."""
    return texts.withColumns(
        {
            "pesel_ok": pesel_ok("pesel"),
            "surname_ok": surname_ok("surname"),
            "birth_ok": birth_ok("pesel", "birth_date"),
        }
    )


def distinct_loans(loans: DataFrame) -> DataFrame:
    """One row per loan_id; rows equal in loan_id are copies of one loan."""
    return loans.dropDuplicates(["loan_id"])


def overdue_readers(readers: DataFrame, loans: DataFrame, days: int, as_of: dt.date) -> DataFrame:
    """Readers holding any loan at least ``days`` calendar days old on ``as_of``, with
    their PESEL text and the number of distinct loans they hold, old or new.

    One aggregate per reader replaces a self-join of each reader's loans: the
    oldest loan decides, and distinct loan ids are counted.  Loan length and
    returns are ignored.  Only readers present in ``readers`` are returned.
    """
    per_reader = (
        loans.groupBy("reader_id")
        .agg(F.min("loan_date").alias("_first"), F.count_distinct("loan_id").alias("loan_count"))
        .where(F.datediff(F.lit(as_of), F.col("_first")) >= days)
    )
    # Join first, so only the qualifying readers' documents are parsed.
    return per_reader.join(readers.select("reader_id", "doc"), "reader_id").select(
        "reader_id", json_text_fields("doc", ["pesel"]).pesel.alias("pesel"), "loan_count"
    )


def borrow_days(loans: DataFrame, reader_ids: DataFrame) -> DataFrame:
    """Total days of distinct loans for each listed reader that has a loan; NULL days
    are skipped and the total is NULL when all are NULL."""
    listed = reader_ids.select("reader_id").distinct()
    return (
        distinct_loans(loans)
        .join(listed, "reader_id", "left_semi")
        .groupBy("reader_id")
        .agg(F.sum("days").alias("total_days"))
    )


def first_failure(checks: DataFrame) -> Column:
    """Name of the first failed check in the order pesel, surname, birth_date."""
    return (
        F.when(~F.col("pesel_ok"), F.lit("pesel"))
        .when(~F.col("surname_ok"), F.lit("surname"))
        .when(~F.col("birth_ok"), F.lit("birth_date"))
    )


def validated_ingest(readers: DataFrame) -> DataFrame:
    """Decide each registration alone: ``'accepted'`` when all three checks pass, else
    ``'rejected'`` with ``reason`` the first failed check.  Accepted rows carry the
    reader columns (birth date as a date, last loan NULL); rejected rows carry
    NULLs there.  Accepted plus rejected is the input."""
    checked = with_checks(reader_texts(readers))
    reason = first_failure(checked)
    ok = reason.isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return checked.select(
        "reader_id",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        reason.alias("reason"),
        keep(F.col("pesel")).alias("pesel"),
        keep(F.col("surname")).alias("surname"),
        keep(F.col("city")).alias("city"),
        keep(F.try_to_date(F.col("birth_date"), "yyyy-MM-dd")).alias("birth_date"),
        F.lit(None).cast("date").alias("last_loan"),
    )


def reader_quality_report(readers: DataFrame) -> DataFrame:
    """How many registrations fail each check, each check counted on its own:
    'not_object', 'pesel', 'surname', 'birth_date', 'phone_missing' and 'resent'
    (the same document text as an earlier registration).

    The checks run during the scan.  Only a digest of each text and its counts are
    shuffled, to find the texts that were sent ``k`` times and so resent ``k - 1`` times.
    """
    checked = with_checks(reader_texts(readers.select("doc"), READER_FIELDS))
    failing = {
        "not_object": ~F.col("is_object"),
        "pesel": ~F.col("pesel_ok"),
        "surname": ~F.col("surname_ok"),
        "birth_date": ~F.col("birth_ok"),
        "phone_missing": F.col("phone").isNull(),
    }
    texts = checked.groupBy(F.sha2("doc", 256).alias("_text")).agg(
        (F.count("*") - 1).alias("resent"), *[F.count_if(flag).alias(name) for name, flag in failing.items()]
    )
    totals = texts.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in (*failing, "resent")])
    return totals.unpivot([], list(totals.columns), "check", "failing")


def loans_by_city_year(readers: DataFrame, loans: DataFrame) -> DataFrame:
    """Per reader city (the registration's city text; NULL when unknown) and loan
    year: distinct loans, distinct readers and total loan days (NULL days skipped).
    Each registration document is parsed once, before the join."""
    cities = readers.select("reader_id", json_text_fields("doc", ["city"]).city.alias("city"))
    return (
        distinct_loans(loans)
        .join(cities, "reader_id", "left")
        .groupBy("city", F.year("loan_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_distinct("reader_id").alias("readers"),
            F.sum("days").alias("total_days"),
        )
    )


def overdue_fines(loans: DataFrame, returns: DataFrame, as_of: dt.date, daily: decimal.Decimal) -> DataFrame:
    """Per reader, loans kept longer than allowed by ``as_of``, their days over and the fine.

    A loan ends on its earliest return, or on ``as_of`` if it is still out by then.  Loans
    made later, or without a length, are never overdue.  Copies of a loan or of a return
    count once.
    """
    ends = returns.groupBy("loan_id").agg(F.min("returned_on").alias("_end"))

    def days_over(end: Column) -> Column:
        return F.datediff(end, "loan_date").cast("long") - F.col("days")

    # Only loans past their due date on as_of can be overdue, so the rest skip the join.
    past_due = loans.where((F.col("loan_date") <= F.lit(as_of)) & (days_over(F.lit(as_of)) > 0))
    late = past_due.select("loan_id", "reader_id", "loan_date", "days").dropDuplicates(["loan_id"]).join(ends, "loan_id", "left")
    late = late.select("reader_id", days_over(F.least("_end", F.lit(as_of))).alias("_over")).where("_over > 0")
    totals = late.groupBy("reader_id").agg(F.count("*").alias("overdue_loans"), F.sum("_over").alias("overdue_days"))
    return totals.withColumn("fine", (F.col("overdue_days") * F.lit(daily)).cast("decimal(19,4)"))


def _newest(value: str) -> Column:
    """``value`` of the newest loan in which it is not NULL."""
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.struct("loan_date", "loan_id"))).alias(value)


def catalogue(loans: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Books, copies and loans as three flat tables, from loans that embed both.

    Where loans disagree on a book or a copy, each column keeps the value of the newest
    loan that has one.  Repeated loans count once.  A loan without a copy, book or ISBN
    stays in the loan table but describes no book.
    """
    flat = loans.select("loan_id", "reader_id", "loan_date", "days", "copy.copy_id", "copy.shelf_mark", "copy.book.*")
    books = flat.where("isbn is not null").groupBy("isbn").agg(
        *[_newest(c) for c in ("title", "author", "year", "price", "lent_last_month")],
        F.count_distinct("copy_id").alias("copies"),
        F.count_distinct("loan_id").alias("loans"),
    )
    copies = flat.where("copy_id is not null").groupBy("copy_id").agg(_newest("shelf_mark"), _newest("isbn"))
    return books, copies, flat.select("loan_id", "reader_id", "copy_id", "loan_date", "days").distinct()
