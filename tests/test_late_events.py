"""Events that arrive late, and dates in other time zones."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from sentinela.plans import analyses
from sentinela.sources import schemas, tables
from sentinela.streaming import jobs as streams


def test_new_patients_are_stored_once_however_late(spark, tmp_path):
    source, part = str(tmp_path / "feed"), str(tmp_path / "part")
    os.makedirs(source)
    columns = {f.name: F.lit(None).cast(f.dataType) for f in schemas.PACIENTES_MUDANCAS.fields}
    for n, days in enumerate((0, 30, 60)):  # the latest file first; each repeats an event of the one before
        at = F.lit(dt.datetime(2021, 9, 1) - dt.timedelta(days=days))
        rows = spark.range(max(10 * n - 1, 0), 10 * n + 10).select(*(
            {**columns, "nr_evento": F.col("id"), "ts_evento": at, "ts_chegada": at, "operacao": F.lit("INSERT"),
             "id_paciente": F.col("id").cast("string"), "ic_sexo": F.lit("F"), "aa_nascimento": F.lit(1980)}[f.name].cast(f.dataType).alias(f.name)
            for f in schemas.PACIENTES_MUDANCAS.fields))
        rows.coalesce(1).write.parquet(f"{part}{n}")
        name = next(f for f in os.listdir(f"{part}{n}") if f.endswith(".parquet"))
        shutil.copy(f"{part}{n}/{name}", f"{source}/{n}.parquet")
        os.utime(f"{source}/{n}.parquet", (1_600_000_000 + n, 1_600_000_000 + n))
    for _ in range(2):  # the second call restarts from the checkpoint and finds nothing new
        stored = streams.stream_new_patients(spark, source, str(tmp_path / "out"), files_per_batch=1)
        assert sorted(r.nr_evento for r in stored.collect()) == list(range(30))


def test_retests_do_not_depend_on_the_time_zone(spark):
    columns = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.EXAMES.fields}
    rows = spark.createDataFrame([(1, dt.date(2021, 3, 28), "não detectado"), (2, dt.date(2021, 3, 29), "detectado")], "i long, d date, r string")
    exams = rows.select(*({**columns, "id_exame": F.col("i"), "dt_coleta": F.col("d"), "de_resultado": F.col("r"), "id_paciente": F.lit("a"),
                           "de_exame": F.lit("covid-19 pcr")}[f.name].alias(f.name) for f in schemas.EXAMES.fields))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        assert [tuple(r) for r in analyses.retest_after_negative(exams).collect()] == [("covid-19 pcr", 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_dropped_table_is_gone(spark, tmp_path):
    path = f"file://{tmp_path}/table"
    tables.create_table_as(spark.range(3), path)
    tables.drop_table(spark, path, created_here=True)
    assert not tables.path_exists(spark, path)
