"""Who may have infected whom: contacts on the wards, and outbreaks inside hospitals.

A ward is a clinic of a hospital.  Patients' stays are reduced to one row per ward and
day of admission first.  No step compares all patients of a ward with each other.

Each ``*_SQL`` constant states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.operators.groups import connected
from sentinela.operators.intervals import OPEN_END, join_overlapping
from sentinela.operators.skew import ROWS_PER_TASK, salted_join
from sentinela.plans.infections import FIRST_POSITIVES_SQL, first_positives
from sentinela.plans.wards import is_inpatient

WARD = ("id_hospital", "id_clinica")


def ward_stays(outcomes: DataFrame, exams: DataFrame) -> DataFrame:
    """Stays of each patient on a ward, open ones until ``OPEN_END``, with the patient's first positive if any."""
    until = F.coalesce("dt_desfecho", F.lit(OPEN_END).cast("date"))
    known = outcomes.where(is_inpatient()).dropna(subset=["id_paciente", *WARD, "dt_atendimento"])
    stays = (known.where(F.col("dt_atendimento") <= until)
             .groupBy("id_paciente", *WARD, F.col("dt_atendimento").alias("entrada")).agg(F.max(until).alias("saida")))
    return stays.join(first_positives(exams), "id_paciente", "left")


WARD_STAYS_SQL = f"""
SELECT DISTINCT d.id_paciente, id_hospital, id_clinica, dt_atendimento AS entrada,
       coalesce(dt_desfecho, DATE '{OPEN_END}') AS saida, dt_primeiro_positivo AS positivo
FROM desfechos d LEFT JOIN ({FIRST_POSITIVES_SQL}) f ON f.id_paciente = d.id_paciente
WHERE lower(trim(de_tipo_atendimento)) = 'internado' AND d.id_paciente IS NOT NULL AND dt_atendimento IS NOT NULL
"""


def inpatient_contacts(exams: DataFrame, outcomes: DataFrame, before: int = 2, after: int = 10) -> DataFrame:
    """Inpatients who shared a ward with a COVID-positive patient while that patient was infectious.

    A patient counts as infectious from ``before`` days before the first positive result until ``after`` days
    after it.  Each pair has its first and last shared day and the contact's own first positive.
    """
    stays = ward_stays(outcomes, exams)
    positive = F.col("dt_primeiro_positivo")
    cases = stays.where(positive.isNotNull()).select(
        F.col("id_paciente").alias("id_caso"), *WARD, F.greatest("entrada", F.date_sub(positive, before)).alias("_de"),
        F.least("saida", F.date_add(positive, after)).alias("_ate")).where("_de <= _ate")
    others = stays.withColumnsRenamed({"id_paciente": "id_contato", "dt_primeiro_positivo": "_positivo"})
    shared = join_overlapping(others, cases, WARD, ("entrada", "saida"), ("_de", "_ate")).where("id_caso <> id_contato")
    return (shared.groupBy("id_caso", "id_contato")
            .agg(F.min(F.greatest("_de", "entrada")).alias("dt_primeiro"), F.max(F.least("_ate", "saida")).alias("dt_ultimo"),
                 F.max("_positivo").alias("dt_positivo_contato")))


INPATIENT_CONTACTS_SQL = f"""
WITH s AS ({WARD_STAYS_SQL})
SELECT a.id_paciente AS id_caso, b.id_paciente AS id_contato,
       min(greatest(a.entrada, b.entrada, a.positivo - 2)) AS dt_primeiro,
       max(least(a.saida, b.saida, a.positivo + 10)) AS dt_ultimo, any_value(b.positivo) AS dt_positivo_contato
FROM s a JOIN s b ON a.id_hospital = b.id_hospital AND a.id_clinica = b.id_clinica AND a.id_paciente <> b.id_paciente
WHERE greatest(a.entrada, b.entrada, a.positivo - 2) <= least(a.saida, b.saida, a.positivo + 10) AND a.positivo IS NOT NULL
GROUP BY 1, 2
"""


def hospital_outbreaks(exams: DataFrame, outcomes: DataFrame, days: int = 14, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """COVID-positive patients connected by shared ward days, each with its outbreak, the outbreak's size and start.

    Two patients are linked if their first positives are at most ``days`` days apart and both were on one ward on a
    day from ``days`` days before the earlier first positive until the later one.

    On a given ward and day, all patients whose first positive follows within ``days`` days are linked with each
    other, so one of them stands for all.  Patients who tested positive before or after that span can only be
    linked with members of this core, and are if its earliest or latest member is near enough.  So every patient
    and day gives one link at most, and no pairs are formed.
    """
    positive = F.col("dt_primeiro_positivo")
    begin, end = F.greatest("entrada", F.date_sub(positive, 2 * days)), F.least("saida", F.date_add(positive, days))
    present = (ward_stays(outcomes, exams).where(positive.isNotNull() & (begin <= end))
               .select("id_paciente", *WARD, positive, F.explode(F.sequence(begin, end)).alias("_dia")).distinct())
    core = (present.where(F.datediff(positive, "_dia").between(0, days)).groupBy(*WARD, "_dia")
            .agg(F.min("id_paciente").alias("_nucleo"), F.min(positive).alias("_cedo"), F.max(positive).alias("_tarde")))
    near = (F.datediff("_cedo", positive) <= days) & (F.datediff(positive, "_tarde") <= days)
    links = salted_join(present, core, [*WARD, "_dia"], rows_per_task=rows_per_task).where(near).select("id_paciente", "_nucleo")
    groups = connected(links, rows_per_task).select(F.col("no").alias("id_paciente"), F.col("grupo").alias("surto"))
    dated = groups.join(first_positives(exams), "id_paciente")
    sizes = dated.groupBy("surto").agg(F.count(F.lit(1)).alias("pacientes"), F.min(positive).alias("dt_inicio"))
    return salted_join(groups, sizes, ["surto"], rows_per_task=rows_per_task).select("id_paciente", "surto", "pacientes", "dt_inicio")


HOSPITAL_OUTBREAKS_SQL = f"""
WITH RECURSIVE s AS MATERIALIZED (SELECT * FROM ({WARD_STAYS_SQL}) WHERE positivo IS NOT NULL),
l AS MATERIALIZED (
  SELECT DISTINCT a.id_paciente AS a, b.id_paciente AS b
  FROM s a JOIN s b ON a.id_hospital = b.id_hospital AND a.id_clinica = b.id_clinica AND a.id_paciente <> b.id_paciente
  WHERE abs(a.positivo - b.positivo) <= 14
    AND greatest(a.entrada, b.entrada, least(a.positivo, b.positivo) - 14)
        <= least(a.saida, b.saida, greatest(a.positivo, b.positivo))),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b),
g AS (SELECT a AS id_paciente, min(b) AS surto FROM r GROUP BY 1)
SELECT g.id_paciente, surto, count(*) OVER (PARTITION BY surto) AS pacientes,
       min(dt_primeiro_positivo) OVER (PARTITION BY surto) AS dt_inicio
FROM g JOIN ({FIRST_POSITIVES_SQL}) f ON f.id_paciente = g.id_paciente
"""
