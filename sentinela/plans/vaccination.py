"""Infections in relation to dated vaccine doses.

Each ``*_SQL`` constant states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.rules import is_positive_covid, month_start
from sentinela.operators.skew import ROWS_PER_TASK, salted_join
from sentinela.plans.analyses import POS_COVID_SQL
from sentinela.plans.infections import FIRST_POSITIVES_SQL, first_positives


def positives_after_vaccination(exams: DataFrame, doses: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every positive COVID result of a vaccinated patient, with the last dose day before it.

    An as-of join: for each day on which a patient was tested or vaccinated, one pass in
    date order finds the latest earlier dose day and the number of them.  The pass works on
    at most one row per patient and day; only its answers are joined to the results.
    """
    positives = (exams.where(F.col("id_paciente").isNotNull() & F.col("dt_coleta").isNotNull() & is_positive_covid())
                 .select("id_exame", "id_paciente", "dt_coleta"))
    dose_days = (doses.where(F.col("id_paciente").isNotNull() & F.col("dt_aplicacao").isNotNull())
                 .select("id_paciente", F.col("dt_aplicacao").alias("dt_coleta"), F.lit(True).alias("_dose")))
    days = (positives.select("id_paciente", "dt_coleta", F.lit(False).alias("_dose")).unionByName(dose_days)
            .groupBy("id_paciente", "dt_coleta").agg(F.bool_or("_dose").alias("_dose")))
    before = Window.partitionBy("id_paciente").orderBy("dt_coleta").rowsBetween(Window.unboundedPreceding, -1)
    dose_day = F.when(F.col("_dose"), F.col("dt_coleta"))
    known = (days.select("id_paciente", "dt_coleta", F.max(dose_day).over(before).alias("dt_ultima_dose"),
                         F.count(dose_day).over(before).alias("n_datas"))
             .where("n_datas > 0"))
    return (salted_join(positives, known, ["id_paciente", "dt_coleta"], rows_per_task=rows_per_task)
            .select("id_exame", "id_paciente", "dt_coleta", "dt_ultima_dose",
                    F.datediff("dt_coleta", "dt_ultima_dose").alias("dias"), "n_datas"))


POSITIVES_AFTER_VACCINATION_SQL = f"""
SELECT e.id_exame, e.id_paciente, e.dt_coleta, max(v.dt_aplicacao) AS dt_ultima_dose,
       CAST(e.dt_coleta - max(v.dt_aplicacao) AS INTEGER) AS dias, count(DISTINCT v.dt_aplicacao) AS n_datas
FROM exames e JOIN vacinacaocovid_datada v ON v.id_paciente = e.id_paciente AND v.dt_aplicacao < e.dt_coleta
WHERE {POS_COVID_SQL} GROUP BY 1, 2, 3
"""


def incidence_by_vaccination_status(exams: DataFrame, patients: DataFrame, doses: DataFrame) -> DataFrame:
    """Monthly rate of first COVID infections among vaccinated and unvaccinated patients.

    A patient is at risk from the beginning until the month of infection, without vaccine
    until the first month that starts after the first dose, and with it from then on.  Patients
    are counted by (infection month, first vaccinated month), and each such group adds to and
    takes from the number at risk in at most four months; a running sum over the months gives
    the rest, so no patient is repeated per month.
    """
    next_month = lambda d: F.add_months(month_start(d), 1)
    first_dose = (doses.where(F.col("id_paciente").isNotNull() & F.col("dt_aplicacao").isNotNull())
                  .groupBy("id_paciente").agg(F.min("dt_aplicacao").alias("_dose")))
    groups = (patients.select("id_paciente").join(first_positives(exams), "id_paciente", "left")
              .join(first_dose, "id_paciente", "left")
              .groupBy(month_start("dt_primeiro_positivo").alias("_infeccao"), next_month("_dose").alias("_vacinado"))
              .agg(F.count(F.lit(1)).alias("_n")))
    # Months compare as days since 1970; no patient is at risk before `always`, and `never` is beyond every month.
    always, never = F.lit(-(1 << 30)), F.lit(1 << 30)
    month = lambda c: F.unix_date(c)
    after, vaccinated = F.coalesce(month(next_month("_infeccao")), never), F.coalesce(month("_vacinado"), never)
    step = lambda at, status, n, new: F.struct(at.cast("int").alias("_mes"), F.lit(status).alias("vacinado"),
                                               n.alias("_risco"), new.alias("_casos"))
    n, none = F.col("_n"), F.lit(0).cast("long")
    leaves = F.least(after, vaccinated)
    case = F.when(F.col("_infeccao").isNotNull(), n).otherwise(none)
    infected = F.coalesce(month("_infeccao"), never)
    steps = F.array(
        step(always, False, n, none), step(leaves, False, -n, none),
        step(F.least(vaccinated, after), True, n, none), step(after, True, -n, none),
        step(infected, False, none, F.when(vaccinated > infected, case).otherwise(none)),
        step(infected, True, none, F.when(vaccinated <= infected, case).otherwise(none)))
    per_month = (groups.select(F.explode(steps).alias("_s")).groupBy("_s._mes", "_s.vacinado")
                 .agg(F.sum("_s._risco").alias("_risco"), F.sum("_s._casos").alias("casos_novos")))
    # Two rows per month from here on: the windows are as short as the calendar.
    counted = per_month.withColumn("em_risco", F.sum("_risco").over(Window.partitionBy("vacinado").orderBy("_mes")))
    with_case = F.sum("casos_novos").over(Window.partitionBy("_mes")) > 0
    return (counted.withColumn("_com_caso", with_case).where("_com_caso AND em_risco > 0")
            .select(F.date_from_unix_date("_mes").alias("periodo"), "vacinado", "em_risco", "casos_novos",
                    (F.lit(100.0) * F.col("casos_novos") / F.col("em_risco")).alias("incidencia")))


INCIDENCE_BY_VACCINATION_STATUS_SQL = f"""
WITH f AS ({FIRST_POSITIVES_SQL}),
v AS (SELECT id_paciente, min(dt_aplicacao) AS dose FROM vacinacaocovid_datada GROUP BY 1),
p AS (
  SELECT f.dt_primeiro_positivo AS infeccao, v.dose FROM pacientes p
  LEFT JOIN f ON f.id_paciente = p.id_paciente LEFT JOIN v ON v.id_paciente = p.id_paciente),
m AS (SELECT DISTINCT CAST(date_trunc('month', infeccao) AS DATE) AS periodo FROM p WHERE infeccao IS NOT NULL)
SELECT m.periodo, coalesce(p.dose < m.periodo, false) AS vacinado, count(*) AS em_risco,
       count(*) FILTER (WHERE date_trunc('month', p.infeccao) = m.periodo) AS casos_novos,
       100.0 * count(*) FILTER (WHERE date_trunc('month', p.infeccao) = m.periodo) / count(*) AS incidencia
FROM m JOIN p ON p.infeccao IS NULL OR p.infeccao >= m.periodo GROUP BY 1, 2
"""
