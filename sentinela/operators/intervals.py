"""Join rows whose periods share a day, without comparing all rows of a key.

Two periods overlap in exactly one of two ways: the shorter one begins inside the
longer one, or the longer one begins later, inside the shorter one.  Both are
equalities once a period is cut into blocks of 1, 8, 64, ... days: a day lies in
one block of each size, and any period, open ones included, is made up of a few
blocks.  So the join is an ordinary equi-join that yields each overlapping pair
once and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.operators.skew import ROWS_PER_TASK, salted_join

#: End of a period that is still open.
OPEN_END = "9999-12-31"
_SIZES = [8 ** level for level in range(9)]  # the largest exceeds the days of all dates
_BLOCK = "_bloco"


def _day(date: Column) -> Column:
    return F.datediff(date, F.lit("0001-01-01").cast("date")).cast("long")


def _block(level: int, number: Column) -> Column:
    return number + F.lit(level * _SIZES[-1])


def _numbers(begin: Column, end: Column) -> Column:
    """Whole numbers from ``begin`` up to but not including ``end``."""
    return F.when(begin < end, F.sequence(begin, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _blocks(level: int, numbers: Column) -> Column:
    return F.transform(numbers, lambda n: _block(level, n))


def _made_up_of(first: Column, last: Column) -> Column:
    """The largest blocks that make up a period."""
    whole = lambda size: (F.ceil(_day(first) / size), F.floor((_day(last) + 1) / size))
    parts = []
    for level, (size, larger) in enumerate(zip(_SIZES, _SIZES[1:])):
        (begin, end), (inner, outer) = whole(size), whole(larger)
        ends = F.concat(_numbers(begin, inner * 8), _numbers(outer * 8, end))
        blocks = F.when(inner < outer, ends).otherwise(_numbers(begin, end))
        parts.append(_blocks(level, blocks))
    return F.concat(*parts)


def join_overlapping(long: DataFrame, short: DataFrame, keys: Sequence[str], long_period: tuple[str, str],
                     short_period: tuple[str, str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose periods (first and last day, both included) share a day.

    Periods must not be empty or NULL.  Those of ``short`` become one row per day, so they should span days or
    weeks; those of ``long`` may have any length.  Apart from the keys, the two sides' column names must differ.
    """
    first, last = map(F.col, long_period)
    begin, end = map(F.col, short_period)
    starts = len(_SIZES) - 1  # one more level, for the first days of the long periods
    pieces = long.withColumn(_BLOCK, F.explode(F.concat(_made_up_of(first, last), F.array(_block(starts, _day(first))))))
    around = F.array(*(_block(level, F.floor(_day(begin) / size)) for level, size in enumerate(_SIZES[:-1])))
    later = _blocks(starts, _numbers(_day(begin) + 1, _day(end) + 1))
    return salted_join(pieces, short.withColumn(_BLOCK, F.explode(F.concat(around, later))), [*keys, _BLOCK],
                       rows_per_task=rows_per_task).drop(_BLOCK)
