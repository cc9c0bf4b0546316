"""Audited statements on the patients, lab-results and outcomes tables.

The three tables log every inserted, updated or deleted row to the access log,
as an AFTER ... FOR EACH ROW trigger would: one log row per changed row, with the
statement's actor, time, operation and table.  A statement that changes nothing
logs nothing; an update to the same value is still logged.  The vaccination and
strain tables are not audited.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sentinela.operators import audit
from sentinela.operators.changes import Change
from sentinela.sources import tables as table_io

AUDITED_TABLES = ("pacientes", "exames", "desfechos")


@dataclass
class AuditedTables:
    """Tables and their access log, changed statement by statement."""

    spark: SparkSession
    tables: dict[str, DataFrame]
    log: DataFrame
    actor: str | None = None
    statements: list[tuple[str, str]] = field(default_factory=list)

    def run(self, table: str, statement: Callable[[DataFrame], Change], at: dt.datetime | None = None) -> Change:
        """Apply one statement to ``table``; log its affected rows if the table is audited.

        The changed table and the new log rows are checkpointed to the shared checkpoint
        folder, which cuts the lineage of a long run of statements and fixes the drawn ids.
        """
        table_io.work_dir(self.spark)
        change = statement(self.tables[table])
        self.tables[table] = change.table.checkpoint()
        if table in AUDITED_TABLES:
            at = at or audit.batch_timestamp(self.spark)
            rows = audit.audit_rows(change.affected, table, change.operation, self.actor, at,
                                    audit.last_log_id(self.log)).checkpoint()
            self.log = self.log.unionByName(rows)
        self.statements.append((change.operation, table))
        return change
