"""Table changes on immutable snapshots.

Each change returns the new table and the affected rows; the affected rows feed
the access log.  Nothing is changed in place: callers write the new table as a
new snapshot folder (never over a path the plan still reads).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Change:
    """A table after a statement, with the rows the statement touched."""

    table: DataFrame
    affected: DataFrame
    operation: str


def add_column(df: DataFrame, name: str, data_type: T.DataType = T.StringType()) -> DataFrame:
    """Append a column, NULL in every existing row; an existing column keeps its values."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(data_type))


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """The table without one column."""
    return df.drop(name)


def conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows cast to a table's schema by column name; omitted columns become NULL."""
    present = set(rows.columns)
    unknown = present - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"columns not in the table: {sorted(unknown)}")
    return rows.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def insert_rows(table: DataFrame, rows: DataFrame) -> Change:
    """Append rows by column name."""
    new_rows = conform(rows, table.schema)
    return Change(table.unionByName(new_rows), new_rows, "INSERT")


def update_rows(table: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> Change:
    """Set columns from the row's old values, on rows matching ``where`` or on all rows."""
    if where is None:
        new = table.withColumns(dict(assignments))
        return Change(new, table, "UPDATE")
    hit = F.coalesce(where, F.lit(False))
    new = table.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})
    return Change(new, table.where(hit), "UPDATE")


def delete_rows(table: DataFrame, where: Column) -> Change:
    """Remove rows matching ``where``; a NULL predicate keeps the row, as SQL does."""
    hit = F.coalesce(where, F.lit(False))
    return Change(table.where(~hit), table.where(hit), "DELETE")
