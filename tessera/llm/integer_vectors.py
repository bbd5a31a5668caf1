"""Vectors as whole numbers, so that products and sums are exact and equal on every machine."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Components count as no larger than this, so that inner products fit 64 bits.
LARGEST = 1 << 26


def scaled_integers(vector: Column, scale: int) -> Column:
    """``floor(scale * component)`` of each component, worked out in double precision; null
    if the vector is null or holds a null or non-finite component."""
    values = vector.cast("array<double>")
    usable = F.forall(values, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # NaN is above infinity
    whole = F.transform(values, lambda c: F.least(F.greatest(F.floor(c * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    return F.when(usable, whole)
