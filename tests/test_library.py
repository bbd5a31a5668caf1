"""Library jobs: SQL checks, validator cases and name-pair sampling properties."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tessera.functions.validators import birth_ok, pesel_ok, surname_ok
from tessera.operators import library, pairs
from tessera.plans import library as plans
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (plans.overdue_reader_report, plans.OVERDUE_READERS_SQL),
    (plans.listed_reader_days, plans.BORROW_DAYS_SQL),
    (plans.listed_reader_loans, plans.LISTED_LOANS_SQL),
    (plans.pesel_flags, plans.PESEL_FLAGS_SQL),
    (plans.surname_flags, plans.SURNAME_FLAGS_SQL),
    (plans.birth_date_flags, plans.BIRTH_FLAGS_SQL),
    (plans.ingest_registrations, plans.VALIDATED_INGEST_SQL),
    (plans.registration_quality_counts, plans.READER_QUALITY_SQL),
    (plans.validators_from_sql, plans.VALIDATORS_SQL),
    (plans.overdue_readers_from_sql, plans.OVERDUE_READERS_SQL),
    (plans.pesel_and_surname_slices, plans.STRING_SLICES_SQL),
    (plans.surname_case, plans.SURNAME_CASE_SQL),
    (plans.reader_labels, plans.READER_LABELS_SQL),
    (plans.reader_safe_casts, plans.SAFE_CASTS_SQL),
    (plans.all_name_pairs, plans.ALL_PAIRS_SQL),
    (plans.city_loan_activity, plans.CITY_LOAN_ACTIVITY_SQL),
    (plans.reader_fines, plans.READER_FINES_SQL),
    (plans.book_catalogue, plans.BOOK_CATALOGUE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid).collect(), duckdb_rows(sf_mid, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql))


# Invented identifiers, made up for these tests; they belong to no one.
VALIDATOR_CASES = [
    ("85031400007", "Lipska", "1985-03-14", True, True, True),
    ("04310900001", "Li", "2004-11-09", True, True, True),
    ("850314000", "lipska", "1985-03-14", False, False, True),
    ("85031400008", "L", "1985-03-14", False, False, True),
    ("8503140000x", "Łoś", "1985-03-14", False, True, True),
    (None, None, None, False, False, False),
    ("04310900001", "1a", "2004-11-10", True, False, False),
    ("05410100005", " Nowak", "2105-01-01", True, False, False),
    ("85031400007\n", "Nowak ", "1985-03-14", False, True, True),
]


def test_validator_cases(spark):
    df = spark.createDataFrame(
        [c[:3] for c in VALIDATOR_CASES], "pesel string, surname string, birth_date string"
    )
    got = df.select(pesel_ok("pesel"), surname_ok("surname"), birth_ok("pesel", "birth_date")).collect()
    assert [tuple(r) for r in got] == [c[3:] for c in VALIDATOR_CASES]


def test_reader_texts_handle_numbers_nulls_and_non_objects(spark):
    docs = [
        (1, json.dumps({"pesel": 85031400007, "surname": "Ab", "phone": None})),
        (2, "[1, 2]"),
        (3, '{"pesel": "1'),  # truncated on purpose
        (4, '{"surname": "Z\\u0142y"}'),
    ]
    df = spark.createDataFrame(docs, "reader_id bigint, doc string")
    rows = {r.reader_id: r for r in library.reader_texts(df).collect()}
    assert rows[1].pesel == "85031400007" and rows[1].phone is None and rows[1].is_object
    assert not rows[2].is_object and rows[2].pesel is None
    assert not rows[3].is_object and rows[3].pesel is None
    assert rows[4].surname == "Zły"


def _names(spark, n_first=10, n_last=10):
    firsts = [f"F{i}" for i in range(n_first)]
    lasts = [f"L{i}" for i in range(n_last)]
    return spark.createDataFrame(
        [(firsts[i % n_first], lasts[i % n_last]) for i in range(max(n_first, n_last))]
        + [(None, "L0"), ("F0", None)],
        "first_name string, last_name string",
    )


def test_sample_pairs_are_distinct_and_real(spark):
    people = _names(spark)
    got = pairs.sample_unique_pairs(people, 44, seed=42).collect()
    assert len(got) == 44 == len(set(got))
    assert all(r.first_name.startswith("F") and r.last_name.startswith("L") for r in got)


def test_sample_pairs_limit_is_half(spark):
    people = _names(spark)
    assert len(pairs.sample_unique_pairs(people, 50, seed=1).collect()) == 50
    with pytest.raises(pairs.TooManyPairs):
        pairs.sample_unique_pairs(people, 51, seed=1)


def test_sample_pairs_do_not_depend_on_layout(spark):
    people = _names(spark, 7, 13)
    a = sorted(pairs.sample_unique_pairs(people, 30, seed=5).collect())
    b = sorted(pairs.sample_unique_pairs(people.repartition(5), 30, seed=5).collect())
    assert a == b
    assert a != sorted(pairs.sample_unique_pairs(people, 30, seed=6).collect())


def test_sample_pairs_cover_all_pairs_evenly(spark):
    people = _names(spark, 4, 5)
    counts = {}
    for seed in range(60):
        for r in pairs.sample_unique_pairs(people, 10, seed=seed).collect():
            counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    assert len(counts) == 20
    assert max(counts.values()) - min(counts.values()) < 25


def test_ingest_splits_input(spark, sf_mid):
    decided = plans.ingest_registrations(spark, sf_mid)
    n = spark.read.parquet(f"{sf_mid}/readers.parquet").count()
    assert decided.count() == n
    assert decided.where(F.col("outcome") == "accepted").where(F.col("reason").isNotNull()).count() == 0


def test_safe_casts_need_both_digits(spark):
    from tessera.functions import scalars

    df = spark.createDataFrame([("85",), ("5",), ("8x",), ("",), (None,), ("٣٤",)], "s string")
    got = [r[0] for r in df.select(scalars.digits_as_int(F.substring("s", 1, 2), 2)).collect()]
    assert got == [85, None, None, None, None, None]


def test_table_function_takes_its_argument(spark, sf_mid):
    plans.overdue_readers_from_sql(spark, sf_mid)
    via_sql = sorted(tuple(r) for r in spark.sql("SELECT * FROM overdue_readers(2500)").collect())
    readers = spark.read.parquet(f"{sf_mid}/readers.parquet")
    loans = spark.read.parquet(f"{sf_mid}/loans.parquet")
    direct = library.overdue_readers(readers, loans, 2500, plans.OVERDUE_AS_OF)
    assert via_sql == sorted(tuple(r) for r in direct.collect())


def test_quality_counts_of_hand_made_registrations(spark):
    # Made up for the test: one text sent three times, two missing texts, one that is no object.
    docs = ['{"surname": "Nowak"}'] * 3 + [None, None, "[1]"]
    readers = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "reader_id bigint, doc string")
    found = {r.check: r.failing for r in library.reader_quality_report(readers).collect()}
    assert (found["not_object"], found["phone_missing"], found["resent"]) == (3, 6, 3)
    assert set(r.failing for r in library.reader_quality_report(readers.limit(0)).collect()) == {0}
