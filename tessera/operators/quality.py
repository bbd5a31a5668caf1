"""Data-quality checks: CHECK rules, key audits and reference audits.

A rule is a boolean column that should hold for every row.  As with SQL CHECK
constraints, a rule whose test is NULL passes.  Audits return one row per finding
and scale like a group-by: counts are pre-aggregated per key before any join, so a
hot key costs one partial-aggregate row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F


class CheckRefused(RuntimeError):
    """An enabled CHECK rule failed on a changed row; nothing was written.

    ``report`` holds the per-rule report that led to the refusal.
    """

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def fails(rule: Column) -> Column:
    """True when a row breaks ``rule`` (a NULL test passes)."""
    return ~F.coalesce(rule, F.lit(True))


def not_null_rule(column: str) -> Column:
    return F.col(column).isNotNull()


def max_length_rule(column: str, n: int) -> Column:
    """At most ``n`` characters (NULL passes, as in a VARCHAR(n) column)."""
    return F.length(column) <= n


def rule_violations(df: DataFrame, keys: Sequence[str], rules: Mapping[str, Column]) -> DataFrame:
    """One row per input row and rule it breaks: ``keys`` plus ``rule``, in one scan."""
    names = F.array_compact(
        F.array(*[F.when(fails(test), F.lit(name)) for name, test in rules.items()])
    )
    return df.select(*keys, F.explode(names).alias("rule"))


def _report(changed: DataFrame, rules: Mapping[str, Column], disabled: set[str]):
    counts = changed.agg(*[F.count_if(fails(t)).alias(n) for n, t in rules.items()]).first()
    applied = all(counts[n] == 0 for n in rules if n not in disabled)
    rows = [(n, n not in disabled, int(counts[n]), applied) for n in rules]
    report = changed.sparkSession.createDataFrame(
        rows, "rule string, enabled boolean, violations bigint, applied boolean"
    )
    return report, applied


def check_report(
    changed: DataFrame, rules: Mapping[str, Column], disabled: Iterable[str] = ()
) -> DataFrame:
    """Per rule: whether it is enabled, how many changed rows break it (disabled rules
    are counted too) and whether the change may be applied (no enabled rule broken).

    The counts come from one aggregate over the changed rows; the report has one
    row per rule.
    """
    return _report(changed, rules, set(disabled))[0]


def enforce_checks(
    changed: DataFrame, rules: Mapping[str, Column], disabled: Iterable[str] = ()
) -> DataFrame:
    """Return the :func:`check_report`, or raise :class:`CheckRefused` when an
    enabled rule is broken.  Call it before writing the changed table."""
    report, applied = _report(changed, rules, set(disabled))
    if not applied:
        raise CheckRefused("an enabled check rule is broken; the change is refused", report)
    return report


def column_rule_audit(
    df: DataFrame,
    keys: Sequence[str],
    not_null: Iterable[str] = (),
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """Rows breaking ``NOT NULL`` and ``VARCHAR(n)`` column rules: one row per key
    and broken rule, rules named ``<column>_not_null`` and ``<column>_max_<n>``.
    Lengths count Unicode characters, spaces included."""
    rules = {f"{c}_not_null": not_null_rule(c) for c in not_null}
    rules.update({f"{c}_max_{n}": max_length_rule(c, n) for c, n in (max_length or {}).items()})
    return rule_violations(df, keys, rules).distinct()


def primary_key_audit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values carried by more than one row or with a NULL part, with ``rows``.
    NULLs compare equal for grouping."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) | any_null)
    )


def foreign_key_audit(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, check: str
) -> DataFrame:
    """Non-NULL references of ``child`` with no parent: ``(check, value, rows)``,
    ``value`` being the missing reference as text.  References are counted first,
    so a hot value is one row before the anti join."""
    refs = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("_ref"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_col).alias("_ref"))
    return refs.join(parents, "_ref", "left_anti").select(
        F.lit(check).alias("check"), F.col("_ref").cast("string").alias("value"), "rows"
    )


def missing_references(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str
) -> DataFrame:
    """``(value, rows)`` for each non-NULL ``child_col`` value absent from the parent."""
    refs = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return refs.join(parent.select(F.col(parent_col).alias("value")), "value", "left_anti")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``(value, rows)`` for each ``key`` value on more than one row."""
    return (
        df.groupBy(F.col(key).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
