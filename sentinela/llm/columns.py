"""Small column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.operators.skew import salted_join


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256_of(text: Column) -> Column:
    """Lower-case hexadecimal digest of a text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def fold_of(key: Column, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def beside(table: DataFrame, used: Sequence[str], new: Sequence[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table with the ``new`` columns that a step adds to its ``used`` ones.

    All other columns are packed away for the step, so their names can't clash with those it works with.  Columns
    named like a new one are replaced.
    """
    kept = [c for c in table.columns if c not in new]
    rest = [c for c in kept if c not in used]
    packed = F.struct(*(F.col(f"`{c}`") for c in rest)) if rest else F.lit(None)
    done = step(table.select(*(F.col(f"`{c}`") for c in dict.fromkeys(used)), packed.alias("_rest")))
    return done.select(*(F.col("_rest").getField(c).alias(c) if c in rest else F.col(f"`{c}`") for c in kept), *new)


def broadcast_if_small(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a table of short rows for broadcasting if it has at most ``most_rows``; else leave the join to Spark."""
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table


def join_evenly(big: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join so that no key of ``big`` brings more rows to a task than an even share; ``big`` should be a stored table."""
    tasks = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted_join(big, other, keys, how, rows_per_task=big.count() // tasks + 1)
