"""Merge registrations of one person, and carry the merge over to the person's loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.validators import pesel_ok
from tessera.operators.library import distinct_loans, reader_texts
from tessera.session import fresh_dir
from tessera.sources.tables import write_table

FIELDS = ("surname", "name", "phone", "city", "birth_date")


def _newest(field: str) -> Column:
    """``field`` of the newest registration in which it is not null."""
    return F.max_by(field, F.when(F.col(field).isNotNull(), F.struct("received_at", "reader_id"))).alias(field)


def merge_readers(readers: DataFrame, loans: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merged readers, the map from each old reader id to its person's, and the loans under
    their persons' ids; all three are written tables.

    Registrations with the same valid PESEL are one person, who keeps the smallest of their
    ids and of each field the newest value.  A registration without a valid PESEL is a person
    of its own, so a mistyped number never joins strangers.  Loans count once by ``loan_id``;
    loans of unknown readers keep their reader id.

    Each document is parsed once.  Persons are aggregated before anything is joined, so a
    registration sent again very often costs one row for each task.
    """
    folder = fresh_dir(readers.sparkSession, "reader_merge")
    texts = reader_texts(readers, ("pesel", *FIELDS))
    # The key of a person: a valid PESEL, or else the registration's own id.
    known = F.when(pesel_ok("pesel"), F.col("pesel"))
    texts = texts.select("reader_id", "received_at", "pesel", *FIELDS, F.coalesce(known, F.concat(F.lit("#"), "reader_id")).alias("person"))
    texts = write_table(texts, f"{folder}/registrations")
    persons = texts.groupBy("person").agg(
        F.min("reader_id").alias("reader_id"), F.max("pesel").alias("pesel"), *[_newest(f) for f in FIELDS], F.count("*").alias("registrations")
    )
    persons = write_table(persons, f"{folder}/persons")
    ids = texts.select(F.col("reader_id").alias("old_reader_id"), "person").distinct().join(persons.select("person", "reader_id"), "person")
    ids = write_table(ids.select("old_reader_id", "reader_id"), f"{folder}/ids")

    moved = distinct_loans(loans).withColumnRenamed("reader_id", "old_reader_id").join(ids, "old_reader_id", "left")
    moved = moved.withColumn("reader_id", F.coalesce("reader_id", "old_reader_id")).select(*loans.columns)
    moved = write_table(moved, f"{folder}/loans")
    counts = moved.groupBy("reader_id").agg(F.count("*").alias("loan_count"))
    merged = persons.drop("person").join(counts, "reader_id", "left").fillna(0, ["loan_count"])
    return write_table(merged, f"{folder}/readers"), ids, moved
