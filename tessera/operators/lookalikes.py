"""Registrations that differ by at most one typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.operators.library import reader_texts
from tessera.session import fresh_dir
from tessera.sources.tables import write_table

COMPARED = ("surname", "name", "birth_date")


def _plain(text: str) -> Column:
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def _one_edit(a: str, b: str) -> str:
    """SQL test that one character added, dropped or replaced, or two neighbours swapped,
    turn ``a`` into ``b``."""
    swapped = f"concat(left({a}, i - 1), substr({a}, i + 1, 1), substr({a}, i, 1), substr({a}, i + 2))"
    swap = f"length({a}) > 1 AND length({a}) = length({b}) AND exists(sequence(1, greatest(length({a}) - 1, 1)), i -> {swapped} = {b})"
    return f"({a} <> {b} AND (levenshtein({a}, {b}, 1) = 1 OR ({swap})))"


def reader_lookalikes(readers: DataFrame) -> DataFrame:
    """Pairs of registrations whose surname, name and birth date, in lower case and without
    outer white space, are equal or become so by one edit in one of them: ``reader_id`` (the
    smaller), ``other_id`` and ``edits`` (0 or 1).  A registration that lacks one of the three
    has no pair.

    Two texts one edit apart become equal when each loses at most one character.  So every
    different triple of texts is filed under a hash of each way to drop one character, with
    the other two texts beside it; triples that meet are then compared in full.  No pair can be
    missed, and only triples that agree in nearly everything meet.  Repeated registrations
    are one triple until the very end.
    """
    folder = fresh_dir(readers.sparkSession, "lookalikes")
    texts = reader_texts(readers, COMPARED).select("reader_id", *[_plain(c).alias(c) for c in COMPARED]).dropna()
    texts = write_table(texts, f"{folder}/texts")
    triples = write_table(texts.groupBy(*COMPARED).agg(F.min("reader_id").alias("id")), f"{folder}/triples")

    keys = []
    for place, changed in enumerate(COMPARED):
        beside = ", ".join(c for c in COMPARED if c != changed)
        shorter = f"concat(left({changed}, i - 1), substr({changed}, i + 1))"  # at i = length + 1 nothing is dropped
        keys.append(f"transform(sequence(1, length({changed}) + 1), i -> xxhash64({place}, {beside}, {shorter}))")
    filed = triples.select("id", F.explode(F.array_distinct(F.expr(f"concat({', '.join(keys)})"))).alias("key"))
    met = filed.withColumnRenamed("id", "a").join(filed.withColumnRenamed("id", "b"), "key").where("a < b").select("a", "b").distinct()
    for end in ("a", "b"):
        met = met.join(triples.select(F.col("id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in COMPARED]), end)
    edits = " + ".join(f"CASE WHEN a_{c} = b_{c} THEN 0 WHEN {_one_edit(f'a_{c}', f'b_{c}')} THEN 1 ELSE 2 END" for c in COMPARED)
    close = write_table(met.where(f"{edits} = 1").select("a", "b"), f"{folder}/close")

    members = write_table(texts.join(triples, list(COMPARED)).select("reader_id", "id"), f"{folder}/members")
    other = members.select(F.col("reader_id").alias("other_id"), F.col("id").alias("b"))
    same = members.join(other, F.expr("id = b")).where("reader_id < other_id").select("reader_id", "other_id", F.lit(0).alias("edits"))
    near = close.join(members.withColumnRenamed("id", "a"), "a").join(other, "b")
    return same.unionByName(near.select(F.least("reader_id", "other_id").alias("reader_id"), F.greatest("reader_id", "other_id").alias("other_id"), F.lit(1).alias("edits")))
