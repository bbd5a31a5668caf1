"""Small scalar helpers whose Spark spelling is not obvious."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def trimmed_length(s: Column) -> Column:
    """Characters left after removing trailing spaces."""
    return F.length(F.rtrim(s))


def first_code_point(s: Column) -> Column:
    """Unicode code point of the first character; NULL for an empty or NULL string."""
    return F.when(F.length(s) > 0, F.ascii(s))


def concat_skip_nulls(*parts: Column) -> Column:
    """Concatenate, treating NULL parts as empty strings."""
    return F.concat(*[F.coalesce(p, F.lit("")) for p in parts])


def zero_padded(n: Column, width: int) -> Column:
    """Decimal text of an integer left-padded with zeros; longer values are not cut."""
    return F.format_string(f"%0{width}d", n)


def digits_as_int(s: Column, width: int) -> Column:
    """Integer value of a text of exactly ``width`` ASCII digits, else NULL."""
    exact = s.rlike(f"^[0-9]{{{width}}}$") & (F.length(s) == width)
    return F.when(exact, s.try_cast("int"))


def iso_date(s: Column) -> Column:
    """The date of a YYYY-MM-DD text that is a real calendar date, else NULL."""
    well_formed = s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.length(s) == 10)
    return F.when(well_formed, F.try_to_date(s, "yyyy-MM-dd"))


def money_quotient(x: Column, y: Column, scale: int = 4) -> Column:
    """``x / y`` truncated toward zero to ``scale`` decimal places, computed exactly.

    Decimal division in Spark rounds; repricing needs truncation, so the quotient
    is the integral division of ``x * 10^scale`` by ``y``, scaled back.
    """
    factor = 10**scale
    units = F.call_function("div", x * F.lit(factor), y)
    return (units.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal(38,{scale})")
