"""The course of infections: episodes, survival, and serology after a proven infection.

Every analysis first reduces the results to one row per patient and day, which Spark
combines before the shuffle.  What a patient then brings to a task is bounded by the
calendar, however many results the patient has.

Each ``*_SQL`` constant states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.rules import PCR_EXAM, SEROLOGY_EXAM, is_positive_covid, is_positive_result
from sentinela.plans.analyses import POS_COVID_SQL, POS_SQL


def positive_days(exams: DataFrame) -> DataFrame:
    """Days on which a patient has positive COVID results, with their number."""
    dated = exams.where(F.col("id_paciente").isNotNull() & F.col("dt_coleta").isNotNull() & is_positive_covid())
    return dated.groupBy("id_paciente", "dt_coleta").agg(F.count(F.lit(1)).alias("n_exames"))


def first_positives(exams: DataFrame) -> DataFrame:
    """The day of each patient's first positive COVID result, as ``dt_primeiro_positivo``."""
    dated = exams.where(F.col("id_paciente").isNotNull() & F.col("dt_coleta").isNotNull() & is_positive_covid())
    return dated.groupBy("id_paciente").agg(F.min("dt_coleta").alias("dt_primeiro_positivo"))


FIRST_POSITIVES_SQL = f"""
SELECT id_paciente, min(dt_coleta) AS dt_primeiro_positivo FROM exames
WHERE {POS_COVID_SQL} AND id_paciente IS NOT NULL AND dt_coleta IS NOT NULL GROUP BY 1
"""


def infection_episodes(exams: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Positive results of each patient grouped into episodes, to show suspected reinfections.

    A new episode begins when more than ``max_gap_days`` days have passed since the
    patient's previous positive result.
    """
    in_order = Window.partitionBy("id_paciente").orderBy("dt_coleta")
    gap = F.datediff("dt_coleta", F.lag("dt_coleta").over(in_order))
    days = positive_days(exams).withColumn("_pausa", F.when(gap > max_gap_days, gap))
    numbered = days.withColumn("episodio", (F.count("_pausa").over(in_order) + 1).cast("int"))
    return (numbered.groupBy("id_paciente", "episodio")
            .agg(F.min("dt_coleta").alias("dt_inicio"), F.max("dt_coleta").alias("dt_fim"),
                 F.sum("n_exames").alias("n_exames"), F.max("_pausa").alias("dias_desde_anterior")))


INFECTION_EPISODES_SQL = f"""
WITH p AS (
  SELECT id_paciente, dt_coleta,
         dt_coleta - lag(dt_coleta) OVER (PARTITION BY id_paciente ORDER BY dt_coleta, id_exame) AS pausa
  FROM exames WHERE {POS_COVID_SQL} AND id_paciente IS NOT NULL AND dt_coleta IS NOT NULL),
e AS (
  SELECT *, 1 + count(CASE WHEN pausa > 90 THEN 1 END) OVER (PARTITION BY id_paciente ORDER BY dt_coleta) AS episodio
  FROM p)
SELECT id_paciente, CAST(episodio AS INTEGER) AS episodio, min(dt_coleta) AS dt_inicio, max(dt_coleta) AS dt_fim,
       count(*) AS n_exames, CAST(max(CASE WHEN pausa > 90 THEN pausa END) AS INTEGER) AS dias_desde_anterior
FROM e GROUP BY 1, 2
"""


def survival_after_positive(exams: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Share of COVID-positive patients still alive by days since their first positive result.

    A Kaplan-Meier estimate.  A patient is followed until a recorded death, else until the
    last day that any visit shows; patients lost from view leave the number at risk without
    counting as dead.  Patients without a visit on or after their first positive are left out.

    The windows at the end run over one row per day since infection, not over patients.
    """
    died = F.coalesce(F.upper(F.trim("de_desfecho")).startswith("ÓBITO"), F.lit(False))
    seen = F.explode(F.array(F.struct(F.col("dt_atendimento").alias("visto"), F.lit(False).alias("morte")),
                             F.struct(F.col("dt_desfecho").alias("visto"), died.alias("morte"))))
    days_seen = (outcomes.select("id_paciente", seen.alias("_v")).select("id_paciente", "_v.visto", "_v.morte")
                 .where("visto IS NOT NULL").groupBy("id_paciente", "visto").agg(F.bool_or("morte").alias("morte")))
    followed = (first_positives(exams).join(days_seen, "id_paciente")
                .withColumn("_dia", F.datediff("visto", "dt_primeiro_positivo")).where("_dia >= 0")
                .groupBy("id_paciente")
                .agg(F.min(F.when(F.col("morte"), F.col("_dia"))).alias("_obito"), F.max("_dia").alias("_ultimo")))
    per_day = (followed.groupBy(F.coalesce("_obito", "_ultimo").alias("dia"))
               .agg(F.count(F.lit(1)).alias("_saem"), F.count("_obito").alias("obitos")))
    from_last = Window.orderBy(F.col("dia").desc())
    at_risk = per_day.withColumn("em_risco", F.sum("_saem").over(from_last)).where("obitos > 0")
    alive = F.product(1 - F.col("obitos") / F.col("em_risco")).over(Window.orderBy("dia"))
    return at_risk.select("dia", "em_risco", "obitos", alive.alias("sobrevida"))


SURVIVAL_AFTER_POSITIVE_SQL = f"""
WITH f AS ({FIRST_POSITIVES_SQL}),
d AS (
  SELECT f.id_paciente, f.dt_primeiro_positivo AS inicio,
         min(d.dt_desfecho) FILTER (WHERE d.dt_desfecho >= f.dt_primeiro_positivo
                                    AND starts_with(upper(trim(d.de_desfecho)), 'ÓBITO')) AS obito,
         max(greatest(d.dt_atendimento, d.dt_desfecho)) AS ultimo
  FROM f JOIN desfechos d ON d.id_paciente = f.id_paciente GROUP BY 1, 2),
t AS (
  SELECT CAST(coalesce(obito, ultimo) - inicio AS INTEGER) AS dia, obito IS NOT NULL AS morreu FROM d
  WHERE obito IS NOT NULL OR ultimo >= inicio),
r AS (
  SELECT dia, count(*) FILTER (WHERE morreu) AS obitos,
         CAST(sum(count(*)) OVER (ORDER BY dia DESC) AS BIGINT) AS em_risco
  FROM t GROUP BY dia)
SELECT dia, em_risco, obitos, product(1 - obitos / em_risco) OVER (ORDER BY dia) AS sobrevida FROM r WHERE obitos > 0
"""


def serology_after_pcr(exams: DataFrame, pcr: str = PCR_EXAM, serology: str = SEROLOGY_EXAM) -> DataFrame:
    """How often serology confirms an infection that PCR has proven, by whole weeks since the PCR.

    A low share in the first weeks only means that the test came too early.
    """
    positive = F.coalesce(is_positive_result(), F.lit(False))
    dated = exams.where(F.col("id_paciente").isNotNull() & F.col("dt_coleta").isNotNull())
    start = (dated.where((F.col("de_exame") == pcr) & positive)
             .groupBy("id_paciente").agg(F.min("dt_coleta").alias("_inicio")))
    tested = (dated.where(F.col("de_exame") == serology)
              .groupBy("id_paciente", "dt_coleta").agg(F.bool_or(positive).alias("_positivo")))
    week = F.floor(F.datediff("dt_coleta", "_inicio") / 7).cast("int")
    per_patient = (tested.join(start, "id_paciente").where(F.col("dt_coleta") >= F.col("_inicio"))
                   .groupBy("id_paciente", week.alias("semana")).agg(F.bool_or("_positivo").alias("_positivo")))
    return (per_patient.groupBy("semana")
            .agg(F.count(F.lit(1)).alias("pacientes"), F.count_if("_positivo").alias("positivos"))
            .withColumn("percentual", F.lit(100.0) * F.col("positivos") / F.col("pacientes")))


SEROLOGY_AFTER_PCR_SQL = f"""
WITH s AS (
  SELECT id_paciente, min(dt_coleta) AS inicio FROM exames
  WHERE de_exame = '{PCR_EXAM}' AND {POS_SQL} AND dt_coleta IS NOT NULL GROUP BY 1)
SELECT CAST((e.dt_coleta - s.inicio) // 7 AS INTEGER) AS semana, count(DISTINCT e.id_paciente) AS pacientes,
       count(DISTINCT CASE WHEN {POS_SQL} THEN e.id_paciente END) AS positivos,
       100.0 * count(DISTINCT CASE WHEN {POS_SQL} THEN e.id_paciente END) / count(DISTINCT e.id_paciente) AS percentual
FROM exames e JOIN s ON s.id_paciente = e.id_paciente
WHERE e.de_exame = '{SEROLOGY_EXAM}' AND e.dt_coleta >= s.inicio GROUP BY 1
"""
