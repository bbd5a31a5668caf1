"""Library jobs over readers (registration documents) and loans, the reader
validators, and the name-pair jobs over shoppers."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions import scalars
from tessera.functions.json_fields import text_fields_sql
from tessera.functions.validators import register_validators
from tessera.operators import library, lookalikes, pairs, reader_merge, timelines
from tessera.session import fresh_dir, read_table
from tessera.sources import tables

# Overdue report parameters: loans at least this many days old on this date.
OVERDUE_DAYS = 2000
OVERDUE_AS_OF = dt.date(2025, 1, 1)

# Daily fine for overdue loans, and the date up to which it is owed.
FINE_AS_OF = dt.date(2024, 7, 1)
DAILY_FINE = decimal.Decimal("0.50")

# Loans count as lent up to this date.
LENT_UNTIL = dt.date(2025, 1, 1)

# Sample size and seed of the random name pairs.
PAIR_COUNT = 44
PAIR_SEED = 42


def _readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readers")


def _loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loans")


def _listed_readers(readers: DataFrame) -> DataFrame:
    """Reader ids divisible by 3, each written twice, as a caller's id list would."""
    ids = readers.where(F.col("reader_id") % 3 == 0).select("reader_id")
    return ids.unionAll(ids)


# DuckDB view of readers with the text of each document field.
READER_TEXT_SQL = """
(SELECT reader_id, received_at, doc, is_object,
        json_extract_string(odoc, '$.pesel') AS pesel,
        json_extract_string(odoc, '$.surname') AS surname,
        json_extract_string(odoc, '$.name') AS name,
        json_extract_string(odoc, '$.phone') AS phone,
        json_extract_string(odoc, '$.city') AS city,
        json_extract_string(odoc, '$.birth_date') AS birth_date,
        json_extract_string(odoc, '$.last_loan') AS last_loan
 FROM (SELECT *, CASE WHEN is_object THEN vdoc END AS odoc
       FROM (SELECT *, COALESCE(json_type(vdoc) = 'OBJECT', false) AS is_object
             FROM (SELECT *, CASE WHEN json_valid(doc) THEN doc END AS vdoc FROM readers) r2) r1) r0)
"""


def _digit_sql(p: str, i: int) -> str:
    return f"TRY_CAST(substr({p}, {i}, 1) AS INTEGER)"


_WEIGHTED = " + ".join(f"{w} * {_digit_sql('pesel', i)}" for i, w in enumerate((9, 7, 3, 1, 9, 7, 3, 1, 9, 7), 1))
_MM = "TRY_CAST(substr(pesel, 3, 2) AS INTEGER)"
_BUILT = (
    f"printf('%04d-%02d-%s', CASE WHEN {_MM} > 20 THEN 2000 ELSE 1900 END + TRY_CAST(substr(pesel, 1, 2) AS INTEGER), "
    f"CASE WHEN {_MM} > 20 THEN {_MM} - 20 ELSE {_MM} END, substr(pesel, 5, 2))"
)

# DuckDB view adding the three validator flags.
READER_CHECKS_SQL = f"""
(SELECT *,
   COALESCE(length(pesel) = 11 AND regexp_full_match(pesel, '[0-9]{{11}}')
            AND ({_WEIGHTED}) % 10 = {_digit_sql('pesel', 11)}, false) AS pesel_ok,
   COALESCE(length(rtrim(surname, ' ')) >= 2 AND substr(surname, 1, 1) <> lower(substr(surname, 1, 1)), false) AS surname_ok,
   COALESCE(regexp_matches(pesel, '^[0-9]{{6}}') AND TRY_CAST({_BUILT} AS DATE) IS NOT NULL
            AND {_BUILT} = birth_date, false) AS birth_ok
 FROM {READER_TEXT_SQL} t)
"""


def overdue_reader_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers with a loan at least 2000 days old on 2025-01-01 and their loan count."""
    return library.overdue_readers(_readers(spark, tables_dir), _loans(spark, tables_dir), OVERDUE_DAYS, OVERDUE_AS_OF)


OVERDUE_READERS_SQL = f"""
SELECT r.reader_id, r.pesel, COUNT(DISTINCT l.loan_id) AS loan_count
FROM {READER_TEXT_SQL} r JOIN loans l ON l.reader_id = r.reader_id
GROUP BY r.reader_id, r.pesel
HAVING MIN(l.loan_date) <= DATE '2025-01-01' - INTERVAL {OVERDUE_DAYS} DAY
"""


def listed_reader_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total loan days of each listed reader that has a loan."""
    return library.borrow_days(_loans(spark, tables_dir), _listed_readers(_readers(spark, tables_dir)))


BORROW_DAYS_SQL = """
SELECT reader_id, SUM(days) AS total_days
FROM (SELECT DISTINCT loan_id, reader_id, days FROM loans) l
WHERE reader_id IN (SELECT reader_id FROM readers WHERE reader_id % 3 = 0)
GROUP BY reader_id
"""


def listed_reader_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans of listed readers; ids repeated in the list do not repeat loans."""
    loans = _loans(spark, tables_dir)
    return loans.join(_listed_readers(_readers(spark, tables_dir)), "reader_id", "left_semi").select(
        "loan_id", "reader_id", "loan_date", "days"
    )


LISTED_LOANS_SQL = """
SELECT loan_id, reader_id, loan_date, days FROM loans
WHERE reader_id IN (SELECT reader_id FROM readers WHERE reader_id % 3 = 0)
"""


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library.with_checks(library.reader_texts(_readers(spark, tables_dir)))


def pesel_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reader with its PESEL text and whether it is well formed."""
    return _checked(spark, tables_dir).select("reader_id", "pesel", "pesel_ok")


PESEL_FLAGS_SQL = f"SELECT reader_id, pesel, pesel_ok FROM {READER_CHECKS_SQL} c"


def surname_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reader with its surname text and whether it is well formed."""
    return _checked(spark, tables_dir).select("reader_id", "surname", "surname_ok")


SURNAME_FLAGS_SQL = f"SELECT reader_id, surname, surname_ok FROM {READER_CHECKS_SQL} c"


def birth_date_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reader with whether the birth date matches the date in the PESEL."""
    return _checked(spark, tables_dir).select("reader_id", "pesel", "birth_date", "birth_ok")


BIRTH_FLAGS_SQL = f"SELECT reader_id, pesel, birth_date, birth_ok FROM {READER_CHECKS_SQL} c"


def ingest_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append valid registrations to a reader table and quarantine the rest with the
    first failed check, as received, so that they can be repaired; returns every
    registration's outcome."""
    registrations = _readers(spark, tables_dir)
    decided = library.validated_ingest(registrations).checkpoint(eager=True)
    folder = fresh_dir(spark, "readers")
    reader_table = f"{folder}/readers"
    columns = ["reader_id", "pesel", "surname", "city", "birth_date", "last_loan"]
    empty = spark.createDataFrame([], decided.select(*columns).schema)
    tables.write_table(empty, reader_table)
    accepted = decided.where(F.col("outcome") == "accepted").select(*columns)
    tables.append_to_table(accepted, reader_table)
    rejected = decided.where(F.col("outcome") == "rejected").select("reader_id", "reason")
    registrations.join(rejected, "reader_id").write.parquet(f"{folder}/quarantine")
    return decided


VALIDATED_INGEST_SQL = f"""
SELECT reader_id,
       CASE WHEN pesel_ok AND surname_ok AND birth_ok THEN 'accepted' ELSE 'rejected' END AS outcome,
       CASE WHEN NOT pesel_ok THEN 'pesel' WHEN NOT surname_ok THEN 'surname'
            WHEN NOT birth_ok THEN 'birth_date' END AS reason,
       CASE WHEN pesel_ok AND surname_ok AND birth_ok THEN pesel END AS pesel,
       CASE WHEN pesel_ok AND surname_ok AND birth_ok THEN surname END AS surname,
       CASE WHEN pesel_ok AND surname_ok AND birth_ok THEN city END AS city,
       CASE WHEN pesel_ok AND surname_ok AND birth_ok THEN CAST(birth_date AS DATE) END AS birth_date,
       CAST(NULL AS DATE) AS last_loan
FROM {READER_CHECKS_SQL} c
"""


def registration_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many registrations fail each check."""
    return library.reader_quality_report(_readers(spark, tables_dir))


READER_QUALITY_SQL = f"""
WITH c AS {READER_CHECKS_SQL}
SELECT 'not_object' AS "check", COUNT(*) FILTER (WHERE NOT is_object) AS failing FROM c
UNION ALL SELECT 'pesel', COUNT(*) FILTER (WHERE NOT pesel_ok) FROM c
UNION ALL SELECT 'surname', COUNT(*) FILTER (WHERE NOT surname_ok) FROM c
UNION ALL SELECT 'birth_date', COUNT(*) FILTER (WHERE NOT birth_ok) FROM c
UNION ALL SELECT 'phone_missing', COUNT(*) FILTER (WHERE phone IS NULL) FROM c
UNION ALL SELECT 'resent', COUNT(*) - COUNT(DISTINCT doc) FROM readers
"""


def validators_from_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three validators registered as SQL functions and called from SQL."""
    register_validators(spark)
    _readers(spark, tables_dir).createOrReplaceTempView("readers")
    fields = text_fields_sql("doc", ["pesel", "surname", "birth_date"])
    return spark.sql(
        f"""
        SELECT reader_id,
               validate_pesel(f.pesel) AS pesel_ok,
               validate_surname(f.surname) AS surname_ok,
               validate_birth_date(f.pesel, f.birth_date) AS birth_ok
        FROM (SELECT reader_id, {fields} AS f FROM readers)
        """
    )


VALIDATORS_SQL = f"SELECT reader_id, pesel_ok, surname_ok, birth_ok FROM {READER_CHECKS_SQL} c"


def register_overdue_readers(spark: SparkSession, readers_view: str, loans_view: str, as_of: dt.date) -> None:
    """Register the SQL table function ``overdue_readers(days)`` over two views."""
    pesel = text_fields_sql("doc", ["pesel"])
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION overdue_readers(days INT)
        RETURNS TABLE (reader_id BIGINT, pesel STRING, loan_count BIGINT)
        RETURN
          SELECT l.reader_id, r.pesel, l.loan_count
          FROM (SELECT reader_id, min(loan_date) AS first_loan, count(DISTINCT loan_id) AS loan_count
                FROM {loans_view} GROUP BY reader_id) l
          JOIN (SELECT reader_id, {pesel}.pesel AS pesel FROM {readers_view}) r
            ON r.reader_id = l.reader_id
          WHERE datediff(DATE'{as_of.isoformat()}', l.first_loan) >= days
        """
    )


def overdue_readers_from_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overdue-readers report called as a SQL table function with 2000 days."""
    _readers(spark, tables_dir).createOrReplaceTempView("readers")
    _loans(spark, tables_dir).createOrReplaceTempView("loans")
    register_overdue_readers(spark, "readers", "loans", OVERDUE_AS_OF)
    return spark.sql(f"SELECT * FROM overdue_readers({OVERDUE_DAYS})")


def pesel_and_surname_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character slices of PESELs and surnames, and trimmed surname length."""
    t = library.reader_texts(_readers(spark, tables_dir))
    return t.select(
        "reader_id",
        F.substring("pesel", 1, 2).alias("yy"),
        F.substring("pesel", 3, 2).alias("mm"),
        F.right(F.col("pesel"), F.lit(1)).alias("check_char"),
        F.substring("surname", 1, 1).alias("initial"),
        scalars.trimmed_length(F.col("surname")).alias("surname_len"),
    )


STRING_SLICES_SQL = f"""
SELECT reader_id, substr(pesel, 1, 2) AS yy, substr(pesel, 3, 2) AS mm, right(pesel, 1) AS check_char,
       substr(surname, 1, 1) AS initial, CAST(length(rtrim(surname, ' ')) AS INTEGER) AS surname_len
FROM {READER_TEXT_SQL} t
"""


def surname_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased surnames and the code point of their first character."""
    t = library.reader_texts(_readers(spark, tables_dir))
    return t.select(
        "reader_id",
        F.lower("surname").alias("surname_lower"),
        scalars.first_code_point(F.col("surname")).alias("first_code"),
    )


SURNAME_CASE_SQL = f"""
SELECT reader_id, lower(surname) AS surname_lower,
       CASE WHEN length(surname) > 0 THEN unicode(surname) END AS first_code
FROM {READER_TEXT_SQL} t
"""


def reader_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenations that skip or propagate NULLs, and zero-padded reader codes."""
    t = library.reader_texts(_readers(spark, tables_dir))
    sep = F.lit(", ")
    return t.select(
        "reader_id",
        scalars.concat_skip_nulls(F.col("city"), sep, F.col("surname")).alias("label_skip"),
        F.concat(F.col("city"), sep, F.col("surname")).alias("label_null"),
        F.concat(F.lit("R"), scalars.zero_padded(F.col("reader_id"), 12)).alias("reader_code"),
    )


READER_LABELS_SQL = f"""
SELECT reader_id, COALESCE(city, '') || ', ' || COALESCE(surname, '') AS label_skip,
       city || ', ' || surname AS label_null, 'R' || printf('%012d', reader_id) AS reader_code
FROM {READER_TEXT_SQL} t
"""


def reader_safe_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casts between text, integers and dates that give NULL on bad input."""
    t = library.reader_texts(_readers(spark, tables_dir))
    return t.select(
        "reader_id",
        scalars.digits_as_int(F.substring("pesel", 1, 2), 2).alias("yy_int"),
        scalars.iso_date(F.col("birth_date")).alias("birth"),
        F.to_date("received_at").alias("received_day"),
        F.col("reader_id").cast("string").alias("id_text"),
    )


SAFE_CASTS_SQL = f"""
SELECT reader_id,
       CASE WHEN regexp_full_match(substr(pesel, 1, 2), '[0-9]{{2}}') THEN TRY_CAST(substr(pesel, 1, 2) AS INTEGER) END AS yy_int,
       CASE WHEN regexp_full_match(birth_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(birth_date AS DATE) END AS birth,
       CAST(received_at AS DATE) AS received_day, CAST(reader_id AS VARCHAR) AS id_text
FROM {READER_TEXT_SQL} t
"""


def _shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shoppers").select("first_name", "last_name")


def all_name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a distinct first name and a distinct last name."""
    return pairs.all_pairs(_shoppers(spark, tables_dir))


ALL_PAIRS_SQL = """
SELECT f.first_name, l.last_name
FROM (SELECT DISTINCT first_name FROM shoppers WHERE first_name IS NOT NULL) f
CROSS JOIN (SELECT DISTINCT last_name FROM shoppers WHERE last_name IS NOT NULL) l
"""


def random_name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """44 distinct random name pairs (seed 42), replacing the pair table's contents."""
    sample = pairs.sample_unique_pairs(_shoppers(spark, tables_dir), PAIR_COUNT, PAIR_SEED)
    return tables.replace_from_query(sample, "random_name_pairs")


def city_loan_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans, readers and loan days per reader city and loan year."""
    return library.loans_by_city_year(_readers(spark, tables_dir), _loans(spark, tables_dir))


CITY_LOAN_ACTIVITY_SQL = f"""
SELECT r.city, year(l.loan_date) AS year, COUNT(*) AS loans, COUNT(DISTINCT l.reader_id) AS readers,
       SUM(l.days) AS total_days
FROM (SELECT DISTINCT ON (loan_id) * FROM loans) l LEFT JOIN {READER_TEXT_SQL} r ON r.reader_id = l.reader_id
GROUP BY r.city, year(l.loan_date)
"""


def reader_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each reader owes on 2024-07-01 for loans kept too long."""
    returns = read_table(spark, tables_dir, "loan_returns")
    return library.overdue_fines(_loans(spark, tables_dir), returns, FINE_AS_OF, DAILY_FINE)


READER_FINES_SQL = f"""
SELECT reader_id, COUNT(*) AS overdue_loans, CAST(SUM(late) AS BIGINT) AS overdue_days,
       CAST({DAILY_FINE} * SUM(late) AS DECIMAL(19,4)) AS fine
FROM (SELECT l.reader_id,
             datediff('day', l.loan_date, LEAST(COALESCE(r.ended, DATE '{FINE_AS_OF}'), DATE '{FINE_AS_OF}')) - l.days AS late
      FROM (SELECT DISTINCT ON (loan_id) * FROM loans WHERE loan_date <= DATE '{FINE_AS_OF}') l
      LEFT JOIN (SELECT loan_id, MIN(returned_on) AS ended FROM loan_returns GROUP BY loan_id) r ON r.loan_id = l.loan_id) d
WHERE late > 0 GROUP BY reader_id
"""


def book_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the book, copy and loan tables that the loan documents embed; the books."""
    books, copies, loans = library.catalogue(_loans(spark, tables_dir))
    folder = fresh_dir(spark, "catalogue")
    tables.write_table(copies, f"{folder}/copies")
    tables.write_table(loans, f"{folder}/loans")
    return tables.write_table(books, f"{folder}/books")


def _newest_sql(column: str) -> str:
    return f"(array_agg({column} ORDER BY loan_date DESC, loan_id DESC) FILTER (WHERE {column} IS NOT NULL))[1] AS {column}"


BOOK_CATALOGUE_SQL = f"""
SELECT isbn, {", ".join(map(_newest_sql, ("title", "author", "year", "price", "lent_last_month")))},
       COUNT(DISTINCT copy_id) AS copies, COUNT(DISTINCT loan_id) AS loans
FROM (SELECT loan_id, loan_date, c.copy_id, unnest(c.book)
      FROM (SELECT loan_id, loan_date, "copy" AS c FROM loans) s) f
WHERE isbn IS NOT NULL GROUP BY isbn
"""


def merged_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record for each person among the reader registrations, with all their loans."""
    merged, _, _ = reader_merge.merge_readers(_readers(spark, tables_dir), _loans(spark, tables_dir))
    return merged


MERGED_READERS_SQL = f"""
WITH c AS (SELECT t.*, r.received_at, CASE WHEN pesel_ok THEN pesel ELSE '#' || t.reader_id END AS person
           FROM {READER_CHECKS_SQL} t JOIN (SELECT reader_id, received_at FROM readers) r USING (reader_id)),
     l AS (SELECT person, COUNT(DISTINCT loan_id) AS n FROM loans JOIN c USING (reader_id) GROUP BY 1)
SELECT MIN(reader_id) AS reader_id, MAX(pesel) AS pesel,
       {", ".join(f"LAST({f} ORDER BY received_at, reader_id) FILTER (WHERE {f} IS NOT NULL) AS {f}" for f in reader_merge.FIELDS)},
       COUNT(*) AS registrations, COALESCE(MAX(n), 0) AS loan_count
FROM c LEFT JOIN l USING (person) GROUP BY person
"""


def copies_lent_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies that are recorded as lent out more than once at the same time."""
    return timelines.double_lendings(_loans(spark, tables_dir), read_table(spark, tables_dir, "loan_returns"), LENT_UNTIL)


COPIES_LENT_TWICE_SQL = f"""
WITH r AS (SELECT loan_id, MIN(returned_on) AS back FROM loan_returns GROUP BY 1),
     s AS (SELECT l.copy.copy_id AS copy_id, loan_date, LEAST(COALESCE(back, DATE '{LENT_UNTIL}'), DATE '{LENT_UNTIL}') AS back
           FROM (SELECT DISTINCT ON (loan_id) * FROM loans) l LEFT JOIN r USING (loan_id)),
     d AS (SELECT copy_id, UNNEST(range(CAST(loan_date AS TIMESTAMP), CAST(back AS TIMESTAMP), INTERVAL 1 DAY)) AS day FROM s WHERE copy_id IS NOT NULL),
     n AS (SELECT copy_id, day, COUNT(*) AS held FROM d GROUP BY 1, 2)
SELECT copy_id, CAST(MIN(day) AS DATE) AS first_day, COUNT(*) AS days_double, MAX(held) AS most_loans
FROM n WHERE held >= 2 GROUP BY 1
"""


def mistyped_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of registrations that may be one reader: names and birth date are equal or differ
    by one typing error."""
    return lookalikes.reader_lookalikes(_readers(spark, tables_dir))


_CHANGED = " + ".join(f"(a.{c} <> b.{c})::INT" for c in lookalikes.COMPARED)
_EDITS = " + ".join(f"damerau_levenshtein(a.{c}, b.{c})" for c in lookalikes.COMPARED)

# Every pair of registrations is compared; for small tables only.
MISTYPED_REGISTRATIONS_SQL = f"""
WITH t AS (SELECT reader_id, {", ".join(f"lower(trim({c})) AS {c}" for c in lookalikes.COMPARED)} FROM {READER_TEXT_SQL} r
           WHERE surname IS NOT NULL AND name IS NOT NULL AND birth_date IS NOT NULL)
SELECT a.reader_id, b.reader_id AS other_id, {_CHANGED} AS edits FROM t a JOIN t b ON a.reader_id < b.reader_id
WHERE {_EDITS} <= 1
"""
