"""Inpatient stays: daily census, infections caught in hospital, readmissions.

A stay is recorded by one or more outcome rows, some repeated and some revised.  Rows are
reduced to stays before anything else, combined before the shuffle.

Each ``*_SQL`` constant states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.rules import month_start
from sentinela.plans.infections import FIRST_POSITIVES_SQL, first_positives

STAY_KEY = ("id_hospital", "id_paciente", "id_atendimento")


def is_inpatient() -> Column:
    return F.lower(F.trim("de_tipo_atendimento")) == F.lit("internado")


def stays(outcomes: DataFrame) -> DataFrame:
    """One row per hospital, patient and visit: ``entrada``, ``saida`` (NULL while open) and whether it ended in death."""
    died = F.coalesce(F.upper(F.trim("de_desfecho")).startswith("ÓBITO"), F.lit(False))
    return (outcomes.where(is_inpatient()).groupBy(*STAY_KEY)
            .agg(F.min("dt_atendimento").alias("entrada"), F.max("dt_desfecho").alias("saida"),
                 F.bool_or(died).alias("obito")))


STAYS_SQL = """
SELECT id_hospital, id_paciente, id_atendimento, min(dt_atendimento) AS entrada, max(dt_desfecho) AS saida,
       coalesce(bool_or(starts_with(upper(trim(de_desfecho)), 'ÓBITO')), false) AS obito
FROM desfechos WHERE lower(trim(de_tipo_atendimento)) = 'internado' GROUP BY 1, 2, 3
"""


def daily_inpatient_census(outcomes: DataFrame) -> DataFrame:
    """Inpatients present, admitted and discharged per hospital on every day of the recorded period.

    Admissions and discharges are counted per day, and a running sum over the calendar gives
    those present; no stay is spread over its days.  A task holds the days of one hospital.
    Stays without an admission day, or that end before they begin, are left out.
    """
    valid = stays(outcomes).where(F.col("entrada").isNotNull()
                                  & (F.col("saida").isNull() | (F.col("saida") >= F.col("entrada"))))
    moves = F.explode(F.array(F.struct(F.col("entrada").alias("dia"), F.lit(1).alias("entrou"), F.lit(0).alias("saiu")),
                              F.struct(F.col("saida").alias("dia"), F.lit(0).alias("entrou"), F.lit(1).alias("saiu"))))
    per_day = (valid.select("id_hospital", moves.alias("_m")).where("_m.dia IS NOT NULL")
               .groupBy("id_hospital", "_m.dia")
               .agg(F.sum("_m.entrou").alias("entradas"), F.sum("_m.saiu").alias("saidas")))
    # One row per hospital here, so the window over all of them is small.
    everywhere = Window.partitionBy(F.lit(0))
    calendar = (per_day.groupBy("id_hospital").agg(F.min("dia").alias("_de"), F.max("dia").alias("_ate"))
                .withColumns({"_de": F.min("_de").over(everywhere), "_ate": F.max("_ate").over(everywhere)})
                .select("id_hospital", F.explode(F.sequence("_de", "_ate")).alias("dia"),
                        F.lit(0).cast("long").alias("entradas"), F.lit(0).cast("long").alias("saidas")))
    days = per_day.unionByName(calendar).groupBy("id_hospital", "dia").agg(
        F.sum("entradas").alias("entradas"), F.sum("saidas").alias("saidas"))
    so_far = Window.partitionBy("id_hospital").orderBy("dia")
    present = F.sum(F.col("entradas") - F.col("saidas")).over(so_far) + F.col("saidas")
    return days.withColumn("internados", present)


DAILY_INPATIENT_CENSUS_SQL = f"""
WITH s AS (SELECT * FROM ({STAYS_SQL}) WHERE entrada IS NOT NULL AND (saida IS NULL OR saida >= entrada)),
d AS (SELECT CAST(unnest(generate_series(min(entrada), greatest(max(entrada), max(saida)), INTERVAL 1 DAY)) AS DATE) AS dia
      FROM s)
SELECT h.id_hospital, d.dia, count(*) FILTER (WHERE s.entrada = d.dia) AS entradas,
       count(*) FILTER (WHERE s.saida = d.dia) AS saidas,
       count(*) FILTER (WHERE s.entrada <= d.dia AND (s.saida IS NULL OR s.saida >= d.dia)) AS internados
FROM (SELECT DISTINCT id_hospital FROM s) h CROSS JOIN d JOIN s ON s.id_hospital IS NOT DISTINCT FROM h.id_hospital
GROUP BY 1, 2
"""


def hospital_onset_cases(exams: DataFrame, outcomes: DataFrame, min_days: int = 14) -> DataFrame:
    """Patients whose first positive result was collected at least ``min_days`` days into an inpatient stay.

    Such infections were probably caught in hospital.  Of several matching stays the latest
    counts; a stay without an outcome date is still open.  Outcome rows are reduced to one
    per patient and admission day, which keeps the latest end, before the join.
    """
    # A date beyond any other stands for an open end, so that the latest end is a plain maximum.
    end = F.coalesce("dt_desfecho", F.lit("9999-12-31").cast("date"))
    spans = (outcomes.where(is_inpatient() & F.col("dt_atendimento").isNotNull())
             .groupBy("id_paciente", "dt_atendimento").agg(F.max(end).alias("_fim")))
    during = (F.datediff("dt_primeiro_positivo", "dt_atendimento") >= min_days) & (F.col("_fim") >= F.col("dt_primeiro_positivo"))
    return (first_positives(exams).join(spans, "id_paciente").where(during)
            .groupBy("id_paciente", "dt_primeiro_positivo").agg(F.max("dt_atendimento").alias("dt_internacao"))
            .withColumn("dias", F.datediff("dt_primeiro_positivo", "dt_internacao")))


HOSPITAL_ONSET_CASES_SQL = f"""
WITH f AS ({FIRST_POSITIVES_SQL})
SELECT f.id_paciente, f.dt_primeiro_positivo, max(d.dt_atendimento) AS dt_internacao,
       CAST(f.dt_primeiro_positivo - max(d.dt_atendimento) AS INTEGER) AS dias
FROM f JOIN desfechos d ON d.id_paciente = f.id_paciente
WHERE lower(trim(d.de_tipo_atendimento)) = 'internado' AND d.dt_atendimento <= f.dt_primeiro_positivo - 14
  AND (d.dt_desfecho IS NULL OR d.dt_desfecho >= f.dt_primeiro_positivo)
GROUP BY 1, 2
"""


def readmissions(outcomes: DataFrame, exams: DataFrame, within_days: int = 30) -> DataFrame:
    """Share of discharged inpatients back in hospital within ``within_days`` days, per month of discharge.

    COVID-positive patients (a positive result no later than the discharge) are counted apart.
    Deaths and open stays are no discharges; a stay that begins on the day of discharge is a
    transfer, not a readmission.  A patient's stays are looked at by day: the next admission
    after each day is found among at most one row per day.
    """
    all_stays = stays(outcomes)
    left = all_stays.where(F.col("saida").isNotNull() & F.col("entrada").isNotNull()
                           & (F.col("saida") >= F.col("entrada")) & ~F.col("obito"))
    discharged = left.groupBy("id_paciente", F.col("saida").alias("_dia")).agg(F.count(F.lit(1)).alias("altas"))
    admitted = (all_stays.where(F.col("entrada").isNotNull())
                .select("id_paciente", F.col("entrada").alias("_dia"), F.lit(0).cast("long").alias("altas"),
                        F.col("entrada").alias("_entrada")).distinct())
    later = Window.partitionBy("id_paciente").orderBy(F.unix_date("_dia")).rangeBetween(1, within_days)
    days = (discharged.withColumn("_entrada", F.lit(None).cast("date")).unionByName(admitted)
            .withColumn("_volta", F.col("id_paciente").isNotNull() & (F.count("_entrada").over(later) > 0))
            .where("altas > 0"))
    per_day = (days.join(first_positives(exams), "id_paciente", "left")
               .withColumn("covid_positivo", F.coalesce(F.col("dt_primeiro_positivo") <= F.col("_dia"), F.lit(False))))
    return (per_day.groupBy(month_start("_dia").alias("periodo"), "covid_positivo")
            .agg(F.sum("altas").alias("altas"), F.sum(F.when(F.col("_volta"), F.col("altas")).otherwise(0)).alias("readmissoes"))
            .withColumn("percentual", F.lit(100.0) * F.col("readmissoes") / F.col("altas")))


READMISSIONS_SQL = f"""
WITH s AS ({STAYS_SQL}), f AS ({FIRST_POSITIVES_SQL}),
a AS (
  SELECT s.saida, coalesce(f.dt_primeiro_positivo <= s.saida, false) AS covid_positivo,
         EXISTS (SELECT 1 FROM s n WHERE n.id_paciente = s.id_paciente AND n.entrada - s.saida BETWEEN 1 AND 30) AS volta
  FROM s LEFT JOIN f ON f.id_paciente = s.id_paciente
  WHERE s.saida >= s.entrada AND NOT s.obito)
SELECT CAST(date_trunc('month', saida) AS DATE) AS periodo, covid_positivo, count(*) AS altas,
       count(*) FILTER (WHERE volta) AS readmissoes, 100.0 * count(*) FILTER (WHERE volta) / count(*) AS percentual
FROM a GROUP BY 1, 2
"""
