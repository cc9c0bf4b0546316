"""The access log: one row for every changed row of an audited table.

A log row records who changed a table, when, and how; it holds no row keys or
values.  One batch of changes shares one actor and one timestamp, captured once
on the driver, as a trigger's ``USER`` and ``NOW()`` are per statement.

The rows of a batch differ in nothing but their id, so only their number is
counted; the ids are a range that starts after the last id in the log, which
Spark generates in parallel.  ``AccessLog`` keeps the stored log, which grows by one
folder per batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.sources import schemas, tables

LOG_COLUMNS = ["id", "autor", "carimbo_de_tempo", "operacao", "tabela"]


def batch_timestamp(spark: SparkSession) -> dt.datetime:
    """The session's local time now, taken once for a whole batch."""
    return spark.range(1).select(F.localtimestamp().alias("t")).first()["t"]


def actor_column(actor: str | None) -> Column:
    """The acting user: a name given by the caller, or the session's current user."""
    return F.lit(actor) if actor is not None else F.current_user()


def timestamp_column(at: dt.datetime) -> Column:
    return F.to_timestamp_ntz(F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")))


def last_log_id(log: DataFrame) -> int:
    """Largest id in the log, or 0 for an empty log (one aggregate value to the driver)."""
    value = log.agg(F.max("id").alias("m")).first()["m"]
    return int(value) if value is not None else 0


def numbered_rows(spark: SparkSession, table: str, operation: str, rows: int, actor: str | None, at: dt.datetime,
                  after_id: int) -> DataFrame:
    """``rows`` log rows with consecutive ids above ``after_id``."""
    return spark.range(after_id + 1, after_id + 1 + rows).select(
        "id", actor_column(actor).alias("autor"), timestamp_column(at).alias("carimbo_de_tempo"),
        F.lit(operation).alias("operacao"), F.lit(table).alias("tabela"))


def audit_rows(affected: DataFrame, table: str, operation: str | Column, actor: str | None,
               at: dt.datetime, after_id: int) -> DataFrame:
    """One log row per affected row.

    ``operation`` is a literal such as ``'INSERT'`` or a column of ``affected`` with one of the three operations.
    """
    op = F.lit(operation) if isinstance(operation, str) else operation
    counts = {r["op"]: r["count"] for r in affected.groupBy(op.cast("string").alias("op")).count().collect()}
    rows = numbered_rows(affected.sparkSession, table, "INSERT", 0, actor, at, after_id)
    for name, n in sorted(counts.items()):
        rows = rows.unionByName(numbered_rows(affected.sparkSession, table, name, n, actor, at, after_id))
        after_id += n
    return rows


class AccessLog:
    """A stored access log that batches of changes are appended to, by one writer at a time.

    Every batch is a folder of its own, named by its number.  A batch that failed halfway left no marker of
    success, is not part of the log, and is replaced by the next one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @classmethod
    def start(cls, earlier: DataFrame, path: str) -> AccessLog:
        """A new log that begins with the rows of an earlier one."""
        log = cls(earlier.sparkSession, path)
        log._store(earlier.select(*LOG_COLUMNS), 0)
        return log

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{batch:09d}"

    def _store(self, rows: DataFrame, batch: int) -> DataFrame:
        return tables.write_snapshot_over(rows, self._folder(batch))

    def batches(self) -> int:
        """Number of complete batches, the earlier rows included."""
        done = 0
        while tables.path_exists(self.spark, f"{self._folder(done)}/_SUCCESS"):
            done += 1
        return done

    def read(self) -> DataFrame:
        """All rows of the log."""
        return self.spark.read.schema(schemas.LOGACESSO).parquet(*[self._folder(i) for i in range(self.batches())])

    def append(self, changes: Sequence[tuple[str, str, int]], actor: str | None, at: dt.datetime) -> DataFrame:
        """Log a batch of changes, each a table, an operation and a number of changed rows; returns the new rows."""
        last, rows = last_log_id(self.read()), None
        for table, operation, n in changes:
            more = numbered_rows(self.spark, table, operation, n, actor, at, last)
            rows = more if rows is None else rows.unionByName(more)
            last += n
        return self._store(rows, self.batches())

    def append_events(self, accepted: DataFrame, table: str, operation: Column, actor: str | None, at: dt.datetime) -> DataFrame:
        """Log one row for every accepted event, with the event's operation."""
        return self._store(audit_rows(accepted, table, operation, actor, at, last_log_id(self.read())), self.batches())
