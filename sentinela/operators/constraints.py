"""Table constraints as table-wide jobs.

Parquet stores neither keys nor NOT NULL checks, so each declared constraint is a
query that returns the violating rows.  A batch with any violation is refused
whole, as one SQL statement would be.  All checks keep the multiplicity of their
input: a repeated bad row is reported once per occurrence.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    return cond if cond is not None else F.lit(False)


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any required column; the empty string is not NULL."""
    return df.where(any_null(cols))


def too_wide(widths: Mapping[str, int]) -> Column:
    """Some column, without trailing blanks, is longer than its ``char(n)`` width (Unicode characters)."""
    cond = None
    for c, n in widths.items():
        term = F.coalesce(F.length(F.rtrim(F.col(c))) > F.lit(n), F.lit(False))
        cond = term if cond is None else cond | term
    return cond if cond is not None else F.lit(False)


def check_length(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Rows breaking a declared width; NULL is not a width violation."""
    return df.where(too_wide(widths))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are repeated or incomplete, with row and distinct-row counts.

    Rows are first reduced to distinct rows (NULL equal to NULL) with their counts, so an
    exactly repeated hot row is combined map-side before the key shuffle.
    """
    keys = list(keys)
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*keys).agg(F.sum("_n").alias("n_linhas"),
                                               F.count(F.lit(1)).alias("n_distintas"))
    return per_key.where((F.col("n_linhas") > 1) | any_null(keys))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_keys: Sequence[str],
                      parent_keys: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent (``MATCH SIMPLE``: NULL keys exempt).

    The parent is first cut down to the keys that the child asks for.  Where these are few, as
    with a batch against a large table, Spark sends them to the parent's tasks and the parent
    is never shuffled.  Child multiplicity is kept.
    """
    child_keys = list(child_keys)
    candidates = child.where(~any_null(child_keys))
    parent_side = parent.select(*[F.col(p).alias(c) for p, c in zip(list(parent_keys or child_keys), child_keys)])
    return candidates.join(asked_for(parent_side, candidates, child_keys), child_keys, "left_anti").select(*child.columns)


def asked_for(parent: DataFrame, child: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct keys of ``parent`` that ``child`` refers to."""
    keys = list(keys)
    return parent.select(*keys).join(child.select(*keys).distinct(), keys, "left_semi").distinct()


def cascade_delete(child: DataFrame, deleted_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows that survive the deletion of ``deleted_keys``; NULL keys always survive."""
    return child.join(deleted_keys.select(*keys).distinct(), list(keys), "left_anti").select(*child.columns)


def cascade_update(child: DataFrame, key_map: DataFrame, key: str, new_key: str = "novo") -> DataFrame:
    """Carry changed parent keys to child rows; ``key_map`` maps ``key`` to ``new_key`` one-to-one."""
    mapped = child.join(key_map.select(key, new_key), key, "left")
    return mapped.withColumn(key, F.coalesce(F.col(new_key), F.col(key))).select(*child.columns)


def rule_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], reason_col: str = "motivo") -> DataFrame:
    """One row per (input row, rule it breaks), with the rule's name in ``reason_col``.

    All rules are evaluated in one pass; the names of the broken ones are exploded.
    """
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    broken = F.filter(names, lambda x: x.isNotNull())
    return df.select(*df.columns, F.explode(broken).alias(reason_col))
