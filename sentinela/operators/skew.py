"""Equi-joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task.  The results table has such
keys (the shared patient id for outside samples carries a large share of all
rows), and a join that keeps the rows of that key, such as the fan-out of exams
over a patient's outcomes, would then run in one task.

One rule serves tables of every size: a key is split into its number of rows
divided by the rows one task should take.  Rows of a split key get a part number
from a hash of their own columns (deterministic, so a recomputed task gives the
same parts), and the other side's rows of that key are copied once per part.  The
join runs on (key, part), which keeps inner, left, semi and anti results as they
are.  Rows with a NULL key match nothing and are spread by their hash.

The keys to split are counted exactly, by a map-side combined aggregate, and
broadcast: they number at most the large side's rows divided by ``rows_per_task``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.operators.constraints import any_null

SALT = "_sal"
PARTS = "_partes"
ROWS_PER_TASK = 1_000_000


def split_keys(big: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with more rows than one task should take, each with its number of parts."""
    keys = list(keys)
    return (big.where(~any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_linhas"))
            .where(F.col("_linhas") > rows_per_task)
            .select(*keys, F.ceil(F.col("_linhas") / F.lit(rows_per_task)).cast("long").alias(PARTS)))


def _with_parts(df: DataFrame, keys: Sequence[str], split: DataFrame) -> DataFrame:
    return df.join(F.broadcast(split), list(keys), "left")


def spread_rows(big: DataFrame, keys: Sequence[str], split: DataFrame) -> DataFrame:
    """Give every row of the large side the part of its key that it belongs to."""
    # Maps can't be hashed.
    row = F.xxhash64(*[F.col(f.name) for f in big.schema if "map<" not in f.dataType.simpleString()])
    part = F.when(any_null(keys), row).otherwise(F.pmod(row, F.coalesce(F.col(PARTS), F.lit(1))))
    return _with_parts(big, keys, split).withColumn(SALT, part).drop(PARTS)


def copy_to_parts(other: DataFrame, keys: Sequence[str], split: DataFrame) -> DataFrame:
    """Copy every row of the other side once per part of its key."""
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(PARTS), F.lit(1)) - 1)
    return _with_parts(other, keys, split).withColumn(SALT, F.explode(parts)).drop(PARTS)


def salted_join(big: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner",
                rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``big.join(other, keys, how)`` with no more than about ``rows_per_task`` rows of a key in one task.

    ``how`` is one of inner, left, left_semi, left_anti: the large side must be the
    preserved side.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for salting: {how}")
    keys = list(keys)
    split = split_keys(big, keys, rows_per_task)
    return (spread_rows(big, keys, split)
            .join(copy_to_parts(other, keys, split), keys + [SALT], how).drop(SALT))
