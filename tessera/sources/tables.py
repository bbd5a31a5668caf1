"""Table sources and sinks: typed loads, appends and replacements.

A table that is replaced goes to a new Parquet folder, and the session's name for the table
then points there.  So no plan overwrites a path, least of all one it reads, and a DataFrame
taken from the table earlier still reads the old rows.  Appends add files to a folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from tessera.session import fresh_dir


class NullInRequiredColumn(ValueError):
    """A load would put a NULL into a column declared NOT NULL."""


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at the new path ``path`` (an existing path is an
    error, never replaced) and return the table read back from it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_to_table(rows: DataFrame, path: str) -> DataFrame:
    """Add ``rows`` to the table at ``path`` and return the whole table.  The rows that it
    already holds are neither read nor written again."""
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_from_query(query: DataFrame, name: str) -> DataFrame:
    """Make ``query``'s rows the only ones of the session's table ``name``.

    ``query`` may read the table itself.  A failed write leaves the table as it was.
    """
    written = write_table(query, fresh_dir(query.sparkSession, name))
    written.createOrReplaceTempView(name)
    return written


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df``'s columns to ``schema``, in its order (a pure projection)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_typed_table(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Drop the session's table ``name`` if present, create it with ``schema`` and load
    ``df`` into it; returns the loaded table.

    Parquet accepts but does not enforce NOT NULL, so the required columns are checked with
    one aggregate first; a NULL raises :class:`NullInRequiredColumn` and leaves no table.
    ``df`` may read the dropped table.
    """
    df.sparkSession.catalog.dropTempView(name)
    typed = conform(df, schema)
    required = [f.name for f in schema.fields if not f.nullable]
    if required:
        nulls = typed.agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in required]
        ).first()
        bad = {c: nulls[c] for c in required if nulls[c]}
        if bad:
            raise NullInRequiredColumn(f"NULL in required columns: {bad}")
    return replace_from_query(typed, name)


def rows_to_append(
    schema: StructType, rows: DataFrame, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Rows that name only some of ``schema``'s columns, completed for an append: omitted
    columns take the value in ``defaults`` or NULL."""
    defaults = dict(defaults or {})
    filled: list[Column] = []
    for f in schema.fields:
        if f.name in rows.columns:
            value = F.col(f.name)
        elif f.name in defaults:
            value = F.lit(defaults[f.name])
        else:
            value = F.lit(None)
        filled.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*filled)
