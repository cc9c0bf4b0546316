"""Ordered state per key: "the last value set before this row", skew-safe.

Change feeds are applied one event at a time in event order.  For the feeds here
every event either sets a key's state (present or absent) or leaves it, so the
state seen by an event is the last value set by an earlier event of its key.
That is a prefix scan per key, which a plain window would compute by putting all
events of a key into one task; a key holding a large share of the feed would
then stall the job.

The scan runs over nested chunks instead:

1. rows are cut into chunks, coarse to fine (for instance a day, then a minute
   of it); one aggregate per (key, finest chunk) keeps the chunk's last set
   value (``max_by``, combined map-side), and coarser summaries are folded from
   the finer ones;
2. per level, a window over the summaries of one parent chunk carries the value
   into each child; a key has one summary row per chunk it was active in, not
   one per row;
3. a window per (key, finest chunk) finishes the scan inside the chunk.

The chunk widths bound the work of one task: the finest by the rows of one key
in one finest chunk, each coarser level by the number of its child chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
MINUTE_MICROS = 60_000_000


def time_chunk(ts: str | Column, width_micros: int = DAY_MICROS) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(width_micros)).cast("long")


def day_and_minute(ts: str | Column) -> tuple[Column, Column]:
    """Chunks for an event-time order: the day, then the minute."""
    return time_chunk(ts), time_chunk(ts, MINUTE_MICROS)


def _last_set(v: Column, by: Column) -> Column:
    """The non-NULL ``v`` with the greatest ``by`` (rows with a NULL ``v`` are skipped)."""
    return F.max_by(F.when(v.isNotNull(), v), F.when(v.isNotNull(), by))


def last_set_before(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                    chunk: Column | Sequence[Column]) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` among earlier rows of the same ``key``.

    ``order`` sorts the rows of a key (ties must not occur).  ``chunk`` is one column or
    a sequence of columns from coarse to fine; taken together they must be
    non-decreasing in that order (for instance ``day_and_minute`` of its first column).
    Rows with a NULL key get NULL.
    """
    levels = [chunk] if isinstance(chunk, Column) else list(chunk)
    names = [f"_chunk{i}" for i in range(len(levels))]
    v = F.col(value)
    d = df.withColumns(dict(zip(names, levels)))
    summaries = [d.groupBy(key, *names).agg(_last_set(v, F.struct(*order)).alias("_last"))]
    for i in range(len(names) - 1, 0, -1):
        finer = summaries[0]
        summaries.insert(0, finer.groupBy(key, *names[:i]).agg(_last_set(F.col("_last"), F.col(names[i]))
                                                               .alias("_last")))
    carried = None
    for i, level in enumerate(summaries):
        across = Window.partitionBy(key, *names[:i]).orderBy(names[i]).rowsBetween(Window.unboundedPreceding, -1)
        level = level.withColumn("_carry", F.last("_last", ignorenulls=True).over(across))
        if carried is not None:
            level = (level.join(carried.withColumnRenamed("_carry", "_outer"), [key, *names[:i]], "left")
                     .withColumn("_carry", F.coalesce(F.col("_carry"), F.col("_outer"))))
        carried = level.select(key, *names[: i + 1], "_carry")
    joined = d.join(carried, [key, *names], "left")
    within = Window.partitionBy(key, *names).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    value_before = F.coalesce(F.last(v, ignorenulls=True).over(within), F.col("_carry"))
    return joined.select(*df.columns, F.when(F.col(key).isNotNull(), value_before).alias(out))
