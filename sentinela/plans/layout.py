"""The flag layout of the results table.

A row store would keep two partial indexes, one on inpatient exams and one on
COVID exams.  Here the table is stored partitioned by the two flags, so a query
that needs either subset reads only its folders: the filter on the flag becomes
a partition filter and the other files are never opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.rules import INPATIENT_ORIGIN
from sentinela.plans import analyses
from sentinela.sources import schemas, tables


def exam_flag_layout(exams: DataFrame, path: str, origin: str = INPATIENT_ORIGIN) -> DataFrame:
    """Store exams partitioned by ``fl_internacao`` and ``fl_covid`` and return the stored table."""
    tables.write_flag_layout(exams, path, origin)
    return tables.read_flag_layout(exams.sparkSession, path).select(
        *schemas.EXAMES.fieldNames(), "fl_internacao", "fl_covid")


def inpatient_exams(spark: SparkSession, path: str) -> DataFrame:
    """The inpatient subset, read from its partitions only."""
    return tables.read_flag_layout(spark, path).where(F.col("fl_internacao")).select(*schemas.EXAMES.fieldNames())


def covid_exams(spark: SparkSession, path: str) -> DataFrame:
    """The COVID subset, read from its partitions only."""
    return tables.read_flag_layout(spark, path).where(F.col("fl_covid")).select(*schemas.EXAMES.fieldNames())


def inpatient_records_from_layout(spark: SparkSession, layout_path: str, patients: DataFrame,
                                  outcomes: DataFrame, origin: str = INPATIENT_ORIGIN) -> DataFrame:
    """Inpatient records answered from the layout; equal to the flat-table answer.

    The layout must have been stored with the same ``origin``.
    """
    return analyses.inpatient_records(inpatient_exams(spark, layout_path), patients, outcomes, origin)
