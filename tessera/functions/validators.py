"""Validators of reader registrations: PESEL check digit, surname form and the birth
date coded in the PESEL.

Each validator is one SQL expression.  The same text backs the DataFrame functions
(via ``expr``) and the session SQL functions of :func:`register_validators`, which
Catalyst inlines into the calling plan, so no row leaves the JVM.  Every validator
returns false, never NULL and never an error, on malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

# PESEL check-digit weights of digits 1 to 10; the check digit is the weighted sum mod 10.
PESEL_WEIGHTS = (9, 7, 3, 1, 9, 7, 3, 1, 9, 7)


def _digit(text: str, position: int) -> str:
    return f"(ascii(substr({text}, {position}, 1)) - 48)"


def pesel_ok_sql(pesel: str) -> str:
    """Exactly 11 ASCII digits whose weighted sum of digits 1-10 mod 10 is digit 11."""
    weighted = " + ".join(
        f"{w} * {_digit(pesel, i)}" for i, w in enumerate(PESEL_WEIGHTS, start=1)
    )
    return (
        f"coalesce(length({pesel}) = 11 AND {pesel} RLIKE '^[0-9]{{11}}$' "
        f"AND pmod({weighted}, 10) = {_digit(pesel, 11)}, false)"
    )


def surname_ok_sql(surname: str) -> str:
    """At least two characters without trailing spaces, and a first character that
    lower-casing changes (an upper-case letter)."""
    first = f"substr({surname}, 1, 1)"
    return f"coalesce(length(rtrim({surname})) >= 2 AND {first} <> lower({first}), false)"


def pesel_birth_text_sql(pesel: str) -> str:
    """The YYYY-MM-DD text coded by PESEL digits 1-6, or NULL when those are not six
    digits or do not form a calendar date.  A month above 20 means 20YY and the
    month minus 20, otherwise 19YY."""
    mm = f"try_cast(substr({pesel}, 3, 2) AS INT)"
    built = (
        f"format_string('%04d-%02d-%s', "
        f"IF({mm} > 20, 2000, 1900) + try_cast(substr({pesel}, 1, 2) AS INT), "
        f"IF({mm} > 20, {mm} - 20, {mm}), substr({pesel}, 5, 2))"
    )
    return (
        f"CASE WHEN {pesel} RLIKE '^[0-9]{{6}}' "
        f"AND try_to_date({built}, 'yyyy-MM-dd') IS NOT NULL THEN {built} END"
    )


def birth_ok_sql(pesel: str, birth_date: str) -> str:
    """The birth date text equals, character for character, the date in the PESEL."""
    return f"coalesce({pesel_birth_text_sql(pesel)} = {birth_date}, false)"


def pesel_ok(pesel: str) -> Column:
    """Validator column over a PESEL text column or SQL expression."""
    return F.expr(pesel_ok_sql(pesel))


def surname_ok(surname: str) -> Column:
    """Validator column over a surname text column or SQL expression."""
    return F.expr(surname_ok_sql(surname))


def birth_ok(pesel: str, birth_date: str) -> Column:
    """Validator column comparing a birth-date text with the date in a PESEL."""
    return F.expr(birth_ok_sql(pesel, birth_date))


def register_validators(spark: SparkSession) -> None:
    """Register validate_pesel(pesel), validate_surname(surname) and
    validate_birth_date(pesel, birth_date) as temporary SQL functions."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION validate_pesel(pesel STRING) "
        f"RETURNS BOOLEAN RETURN {pesel_ok_sql('pesel')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION validate_surname(surname STRING) "
        f"RETURNS BOOLEAN RETURN {surname_ok_sql('surname')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION validate_birth_date(pesel STRING, birth_date STRING) "
        f"RETURNS BOOLEAN RETURN {birth_ok_sql('pesel', 'birth_date')}"
    )
