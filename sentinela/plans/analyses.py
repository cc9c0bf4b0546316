"""Lab-result analyses: COVID exams, positives by age, exam and period, outcomes, strains.

Every function maps DataFrames to a DataFrame and leaves planning to Catalyst.
Two habits keep them fast at scale:

* filters come first, so Parquet prunes columns and pushes the date range;
* distinct-patient counts are pre-aggregated to distinct (patient, group) pairs
  before any join or shuffle on the patient, so a patient holding a large share
  of all rows (the shared id for outside samples) collapses map-side instead of
  landing in one task.

Each ``*_SQL`` constant states the same result in DuckDB SQL over tables
registered under their own names; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.rules import (
    DEFAULT_MONTH, INPATIENT_ORIGIN, LATE_AFTER_HOURS, PCR_EXAM, SEROLOGY_EXAM,
    age_at, in_month, is_covid_exam, is_positive_covid, is_positive_result, lag_hours,
    month_start, rtrim_blanks, week_start,
)
from sentinela.operators.ordered import last_set_before
from sentinela.operators.skew import ROWS_PER_TASK, SALT, copy_to_parts, salted_join, split_keys, spread_rows

DEFAULT_NAMES = (PCR_EXAM, SEROLOGY_EXAM)


# SQL fragments for the DuckDB statements: the same rules as sentinela.functions.rules.
_POS = ("(upper({r}) LIKE '%POSITIVO%' OR upper({r}) LIKE 'DETECTADO%' OR upper({r}) LIKE 'REAGENTE%' "
        "OR upper({r}) LIKE 'AMOSTRA REAGENTE%') AND upper({r}) NOT LIKE "
        "'%A DINÂMICA DE PRODUÇÃO DE ANTICORPOS NA COVID-19 AINDA NÃO É BEM ESTABELECIDA%'")
POS_SQL = "(" + _POS.format(r="de_resultado") + ")"
COVID_SQL = "(upper(de_exame) LIKE '%COVID%')"
POS_COVID_SQL = f"(coalesce({COVID_SQL} AND {POS_SQL}, false))"
MONTH_SQL = "CAST(date_trunc('month', dt_coleta) AS DATE)"
WEEK_SQL = "CAST(date_trunc('week', dt_coleta) AS DATE)"
LAG_SQL = "(epoch_us(ts_recebido) - CAST(epoch(CAST(dt_coleta AS TIMESTAMP)) AS BIGINT) * 1000000) / 3.6e9"


# ---------------------------------------------------------------------------
# Inpatient records
# ---------------------------------------------------------------------------

def _exam_side(exams: DataFrame, origin: str) -> DataFrame:
    return (exams.where(F.col("de_origem") == F.lit(origin))
            .withColumnsRenamed({"id_atendimento": "id_atendimento_exame", "id_hospital": "id_hospital_exame"}))


def _patient_side(patients: DataFrame) -> DataFrame:
    return patients.withColumnRenamed("id_hospital", "id_hospital_paciente")


INPATIENT_COLUMNS = [
    "id_exame", "id_paciente", "id_atendimento_exame", "dt_coleta", "de_origem", "de_exame", "de_analito",
    "de_resultado", "cd_unidade", "de_valor_referencia", "id_hospital_exame", "ts_recebido", "ic_sexo",
    "aa_nascimento", "cd_pais", "cd_uf", "cd_municipio", "cd_cepreduzido", "id_hospital_paciente", "senha",
    "id_atendimento_desfecho", "dt_atendimento", "de_tipo_atendimento", "id_clinica", "de_clinica",
    "dt_desfecho", "de_desfecho", "id_hospital_desfecho",
]


def inpatient_records(exams: DataFrame, patients: DataFrame, outcomes: DataFrame,
                      origin: str = INPATIENT_ORIGIN, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Ward exams with their patient and every outcome of that patient (no limit).

    The join is on the patient, not the visit, so a patient's exams fan out over all of
    the patient's outcomes; the output is a multiset.  The exams of a patient with more
    than ``rows_per_task`` of them are spread over several tasks, and the patient and
    outcome rows are copied to each (see ``sentinela.operators.skew``).
    """
    out_side = outcomes.withColumnsRenamed(
        {"id_atendimento": "id_atendimento_desfecho", "id_hospital": "id_hospital_desfecho"})
    exam_side = _exam_side(exams, origin)
    keys = ["id_paciente"]
    split = split_keys(exam_side, keys, rows_per_task)
    joined = (spread_rows(exam_side, keys, split)
              .join(copy_to_parts(_patient_side(patients), keys, split), keys + [SALT], "inner")
              .join(copy_to_parts(out_side, keys, split), keys + [SALT], "inner"))
    return joined.select(*INPATIENT_COLUMNS)


INPATIENT_ORDER = [
    "id_exame", "id_atendimento_desfecho", "dt_atendimento", "de_tipo_atendimento", "id_clinica",
    "de_clinica", "dt_desfecho", "de_desfecho", "id_hospital_desfecho",
]


def inpatient_records_top(exams: DataFrame, patients: DataFrame, outcomes: DataFrame,
                          origin: str = INPATIENT_ORIGIN, limit: int = 20) -> DataFrame:
    """The first ``limit`` inpatient records in a stated order (as the frequent query shows it).

    Every exam with a patient and an outcome gives at least one record, so the ``limit``
    smallest such exam ids hold the answer.  Only those exams are joined; the fan-out of
    all the others is never built.
    """
    known = (exams.where(F.col("de_origem") == F.lit(origin)).select("id_exame", "id_paciente")
             .join(patients.select("id_paciente"), "id_paciente", "left_semi")
             .join(outcomes.select("id_paciente"), "id_paciente", "left_semi"))
    first = known.select("id_exame").distinct().orderBy("id_exame").limit(limit)
    few = _exam_side(exams, origin).join(F.broadcast(first), "id_exame", "left_semi")
    out_side = outcomes.withColumnsRenamed(
        {"id_atendimento": "id_atendimento_desfecho", "id_hospital": "id_hospital_desfecho"})
    rows = (few.join(_patient_side(patients), "id_paciente", "inner").join(out_side, "id_paciente", "inner")
            .select(*INPATIENT_COLUMNS))
    return rows.orderBy(*[F.col(c).asc_nulls_last() for c in INPATIENT_ORDER]).limit(limit)


BY_VISIT_COLUMNS = [
    "id_exame", "id_paciente", "id_atendimento", "dt_coleta", "de_origem", "de_exame", "de_analito",
    "de_resultado", "cd_unidade", "de_valor_referencia", "id_hospital_exame", "ts_recebido", "ic_sexo",
    "aa_nascimento", "cd_pais", "cd_uf", "cd_municipio", "cd_cepreduzido", "id_hospital_paciente", "senha",
    "dt_atendimento", "de_tipo_atendimento", "id_clinica", "de_clinica", "dt_desfecho", "de_desfecho",
    "id_hospital_desfecho",
]


def inpatient_records_by_visit(exams: DataFrame, patients: DataFrame, outcomes: DataFrame,
                               origin: str = INPATIENT_ORIGIN, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Ward exams with their patient and the outcomes of the same visit only.

    The patient join is salted for hot patients as in ``inpatient_records``; the outcome
    join is on the visit as well, which spreads a hot patient's rows by visit.
    """
    ex = exams.where(F.col("de_origem") == F.lit(origin)).withColumnRenamed("id_hospital", "id_hospital_exame")
    out_side = outcomes.withColumnRenamed("id_hospital", "id_hospital_desfecho")
    with_patient = salted_join(ex, _patient_side(patients), ["id_paciente"], "inner", rows_per_task)
    joined = with_patient.join(out_side, ["id_paciente", "id_atendimento"], "inner")
    return joined.select(*BY_VISIT_COLUMNS)


INPATIENT_RECORDS_SQL = """
SELECT e.id_exame, e.id_paciente, e.id_atendimento AS id_atendimento_exame, e.dt_coleta, e.de_origem, e.de_exame,
       e.de_analito, e.de_resultado, e.cd_unidade, e.de_valor_referencia, e.id_hospital AS id_hospital_exame,
       e.ts_recebido, p.ic_sexo, p.aa_nascimento, p.cd_pais, p.cd_uf, p.cd_municipio, p.cd_cepreduzido,
       p.id_hospital AS id_hospital_paciente, p.senha, d.id_atendimento AS id_atendimento_desfecho,
       d.dt_atendimento, d.de_tipo_atendimento, d.id_clinica, d.de_clinica, d.dt_desfecho, d.de_desfecho,
       d.id_hospital AS id_hospital_desfecho
FROM exames e JOIN pacientes p ON p.id_paciente = e.id_paciente
JOIN desfechos d ON d.id_paciente = p.id_paciente
WHERE e.de_origem = 'Unidades de Internação'
"""

INPATIENT_RECORDS_TOP20_SQL = INPATIENT_RECORDS_SQL + """
ORDER BY id_exame, id_atendimento_desfecho NULLS LAST, dt_atendimento NULLS LAST, de_tipo_atendimento NULLS LAST,
         id_clinica NULLS LAST, de_clinica NULLS LAST, dt_desfecho NULLS LAST, de_desfecho NULLS LAST,
         id_hospital_desfecho NULLS LAST
LIMIT 20
"""

INPATIENT_RECORDS_BY_VISIT_SQL = """
SELECT e.id_exame, e.id_paciente, e.id_atendimento, e.dt_coleta, e.de_origem, e.de_exame,
       e.de_analito, e.de_resultado, e.cd_unidade, e.de_valor_referencia, e.id_hospital AS id_hospital_exame,
       e.ts_recebido, p.ic_sexo, p.aa_nascimento, p.cd_pais, p.cd_uf, p.cd_municipio, p.cd_cepreduzido,
       p.id_hospital AS id_hospital_paciente, p.senha, d.dt_atendimento, d.de_tipo_atendimento, d.id_clinica,
       d.de_clinica, d.dt_desfecho, d.de_desfecho, d.id_hospital AS id_hospital_desfecho
FROM exames e JOIN pacientes p ON p.id_paciente = e.id_paciente
JOIN desfechos d ON d.id_paciente = e.id_paciente AND d.id_atendimento = e.id_atendimento
WHERE e.de_origem = 'Unidades de Internação'
"""


# ---------------------------------------------------------------------------
# Positives by age
# ---------------------------------------------------------------------------

def _positive_covid(exams: DataFrame) -> DataFrame:
    return exams.where(is_positive_covid())


def positives_by_age(patients: DataFrame, exams: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Distinct COVID-positive patients per age in one collection month (all ages).

    The month is a date range, so it reaches the Parquet scan.  Rows are first reduced
    to distinct (patient, collection year), which decides the age, before the join.
    """
    pairs = (_positive_covid(exams.where(in_month("dt_coleta", month)))
             .select("id_paciente", F.year("dt_coleta").alias("ano"))
             .distinct())
    joined = pairs.join(patients.select("id_paciente", "aa_nascimento"), "id_paciente", "inner")
    return (joined.groupBy((F.col("ano") - F.col("aa_nascimento")).cast("int").alias("idade"))
            .agg(F.countDistinct("id_paciente").alias("casos_positivos")))


def positives_by_age_top(patients: DataFrame, exams: DataFrame, month: str = DEFAULT_MONTH,
                         limit: int = 20) -> DataFrame:
    """The ``limit`` ages with the most positive patients; ties by age, NULL age last."""
    return (positives_by_age(patients, exams, month)
            .orderBy(F.col("casos_positivos").desc(), F.col("idade").asc_nulls_last())
            .limit(limit))


def positives_by_age_month(patients: DataFrame, exams: DataFrame) -> DataFrame:
    """Distinct COVID-positive patients per collection month and age, all months at once."""
    pairs = (_positive_covid(exams.where(F.col("dt_coleta").isNotNull()))
             .select("id_paciente", F.date_format("dt_coleta", "yyyy-MM").alias("mes_ano"),
                     F.year("dt_coleta").alias("ano"))
             .distinct())
    joined = pairs.join(patients.select("id_paciente", "aa_nascimento"), "id_paciente", "inner")
    return (joined.groupBy("mes_ano", (F.col("ano") - F.col("aa_nascimento")).cast("int").alias("idade"))
            .agg(F.countDistinct("id_paciente").alias("casos_positivos")))


POSITIVES_BY_AGE_SQL = f"""
SELECT CAST(year(e.dt_coleta) - p.aa_nascimento AS INTEGER) AS idade, count(DISTINCT e.id_paciente) AS casos_positivos
FROM pacientes p JOIN exames e ON p.id_paciente = e.id_paciente
WHERE {COVID_SQL} AND {POS_SQL} AND strftime(e.dt_coleta, '%Y-%m') = '2020-12'
GROUP BY 1
"""

POSITIVES_BY_AGE_TOP20_SQL = POSITIVES_BY_AGE_SQL + "ORDER BY casos_positivos DESC, idade ASC NULLS LAST LIMIT 20\n"

POSITIVES_BY_AGE_MONTH_SQL = f"""
SELECT strftime(e.dt_coleta, '%Y-%m') AS mes_ano, CAST(year(e.dt_coleta) - p.aa_nascimento AS INTEGER) AS idade,
       count(DISTINCT e.id_paciente) AS casos_positivos
FROM pacientes p JOIN exames e ON p.id_paciente = e.id_paciente
WHERE {COVID_SQL} AND {POS_SQL} AND e.dt_coleta IS NOT NULL
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Exam counts and positives per exam
# ---------------------------------------------------------------------------

def covid_exam_counts(exams: DataFrame) -> DataFrame:
    """Rows per COVID exam name, names kept in their original case."""
    return exams.where(is_covid_exam()).groupBy("de_exame").agg(F.count(F.lit(1)).alias("quantidade"))


COVID_EXAM_COUNTS_SQL = f"SELECT de_exame, count(*) AS quantidade FROM exames WHERE {COVID_SQL} GROUP BY de_exame"


def positives_by_exam_literal(exams: DataFrame, first: str = PCR_EXAM, second: str = SEROLOGY_EXAM) -> DataFrame:
    """Patients per exam with the original filter's precedence kept.

    The filter reads ``first OR (second AND positive)``: for ``first`` it counts
    patients tested, not positives.
    """
    name = F.col("de_exame")
    qualifies = (name == F.lit(first)) | ((name == F.lit(second)) & is_positive_result())
    return exams.where(qualifies).groupBy("de_exame").agg(F.countDistinct("id_paciente").alias("casos_positivos"))


POSITIVES_BY_EXAM_LITERAL_SQL = f"""
SELECT de_exame, count(DISTINCT id_paciente) AS casos_positivos FROM exames
WHERE de_exame = '{PCR_EXAM}' OR de_exame = '{SEROLOGY_EXAM}' AND {POS_SQL}
GROUP BY de_exame
"""


def positives_by_exam(exams: DataFrame, names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """Distinct patients with a positive result for each named exam."""
    return (exams.where(F.col("de_exame").isin(list(names)) & is_positive_result())
            .groupBy("de_exame").agg(F.countDistinct("id_paciente").alias("casos_positivos")))


POSITIVES_BY_EXAM_SQL = f"""
SELECT de_exame, count(DISTINCT id_paciente) AS casos_positivos FROM exames
WHERE de_exame IN ('{PCR_EXAM}', '{SEROLOGY_EXAM}') AND {POS_SQL}
GROUP BY de_exame
"""


def _rate(counted: DataFrame) -> DataFrame:
    return counted.withColumn(
        "percentual", F.lit(100.0) * F.col("casos_positivos").cast("double") / F.col("quantidade").cast("double"))


def positivity_rate(exams: DataFrame, names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """Rows, distinct positive patients and their ratio per named exam.

    The ratio divides patients by rows on purpose, as the hand-computed figures did.
    """
    counted = (exams.where(F.col("de_exame").isin(list(names)))
               .groupBy("de_exame")
               .agg(F.count(F.lit(1)).alias("quantidade"),
                    F.countDistinct(F.when(is_positive_result(), F.col("id_paciente"))).alias("casos_positivos")))
    return _rate(counted)


def positivity_rate_literal(exams: DataFrame, first: str = PCR_EXAM, second: str = SEROLOGY_EXAM) -> DataFrame:
    """The same percentage over the literal two-name count."""
    name = F.col("de_exame")
    qualifies = (name == F.lit(first)) | ((name == F.lit(second)) & is_positive_result())
    counted = (exams.where(name.isin(first, second))
               .groupBy("de_exame")
               .agg(F.count(F.lit(1)).alias("quantidade"),
                    F.countDistinct(F.when(qualifies, F.col("id_paciente"))).alias("casos_positivos")))
    return _rate(counted)


POSITIVITY_RATE_SQL = f"""
SELECT de_exame, count(*) AS quantidade,
       count(DISTINCT CASE WHEN {POS_SQL} THEN id_paciente END) AS casos_positivos,
       100.0 * count(DISTINCT CASE WHEN {POS_SQL} THEN id_paciente END) / count(*) AS percentual
FROM exames WHERE de_exame IN ('{PCR_EXAM}', '{SEROLOGY_EXAM}') GROUP BY de_exame
"""

POSITIVITY_RATE_LITERAL_SQL = f"""
SELECT de_exame, count(*) AS quantidade,
       count(DISTINCT CASE WHEN de_exame = '{PCR_EXAM}' OR {POS_SQL} THEN id_paciente END) AS casos_positivos,
       100.0 * count(DISTINCT CASE WHEN de_exame = '{PCR_EXAM}' OR {POS_SQL} THEN id_paciente END) / count(*)
         AS percentual
FROM exames WHERE de_exame IN ('{PCR_EXAM}', '{SEROLOGY_EXAM}') GROUP BY de_exame
"""


# ---------------------------------------------------------------------------
# Trends
# ---------------------------------------------------------------------------

def positives_by_month(exams: DataFrame) -> DataFrame:
    """Distinct positive patients per month of the year, years merged, in month order."""
    return (_positive_covid(exams)
            .groupBy(F.month("dt_coleta").alias("mes"))
            .agg(F.countDistinct("id_paciente").alias("casos_positivos"))
            .orderBy(F.col("mes").asc_nulls_last()))


POSITIVES_BY_MONTH_SQL = f"""
SELECT CAST(month(dt_coleta) AS INTEGER) AS mes, count(DISTINCT id_paciente) AS casos_positivos FROM exames
WHERE {COVID_SQL} AND {POS_SQL} GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def exam_trend(exams: DataFrame, grain: str = "month", name: str | None = None) -> DataFrame:
    """COVID exam volume and distinct positive patients per calendar month or Monday week."""
    rows = exams.where(is_covid_exam())
    if name is not None:
        rows = rows.where(F.col("de_exame") == F.lit(name))
    period = month_start() if grain == "month" else week_start()
    if grain not in ("month", "week"):
        raise ValueError("grain is 'month' or 'week'")
    return (rows.groupBy(period.alias("periodo"))
            .agg(F.count(F.lit(1)).alias("quantidade"),
                 F.countDistinct(F.when(is_positive_result(), F.col("id_paciente"))).alias("casos_positivos")))


EXAM_TREND_MONTHLY_SQL = f"""
SELECT {MONTH_SQL} AS periodo, count(*) AS quantidade,
       count(DISTINCT CASE WHEN {POS_SQL} THEN id_paciente END) AS casos_positivos
FROM exames WHERE {COVID_SQL} GROUP BY 1
"""

EXAM_TREND_WEEKLY_SQL = EXAM_TREND_MONTHLY_SQL.replace(MONTH_SQL, WEEK_SQL)


def positives_by_hospital_month(exams: DataFrame) -> DataFrame:
    """Distinct positive patients per hospital of the exam and calendar month."""
    return (_positive_covid(exams)
            .groupBy("id_hospital", month_start().alias("periodo"))
            .agg(F.countDistinct("id_paciente").alias("casos_positivos")))


POSITIVES_BY_HOSPITAL_MONTH_SQL = f"""
SELECT id_hospital, {MONTH_SQL} AS periodo, count(DISTINCT id_paciente) AS casos_positivos
FROM exames WHERE {POS_COVID_SQL} GROUP BY 1, 2
"""


def first_positive_per_patient(exams: DataFrame) -> DataFrame:
    """Each patient's first positive COVID result: date, smallest exam id that day, positive rows."""
    rows = _positive_covid(exams.where(F.col("id_paciente").isNotNull() & F.col("dt_coleta").isNotNull()))
    first = (rows.groupBy("id_paciente")
             .agg(F.min(F.struct("dt_coleta", "id_exame")).alias("primeiro"),
                  F.count(F.lit(1)).alias("n_exames_positivos")))
    return first.select("id_paciente",
                        F.col("primeiro.dt_coleta").alias("dt_primeiro_positivo"),
                        F.col("primeiro.id_exame").alias("id_exame_primeiro"),
                        "n_exames_positivos")


FIRST_POSITIVE_PER_PATIENT_SQL = f"""
SELECT id_paciente, min(dt_coleta) AS dt_primeiro_positivo,
       arg_min(id_exame, (dt_coleta, id_exame)) AS id_exame_primeiro, count(*) AS n_exames_positivos
FROM exames WHERE {POS_COVID_SQL} AND id_paciente IS NOT NULL AND dt_coleta IS NOT NULL GROUP BY 1
"""


def new_cases_by_month(exams: DataFrame) -> DataFrame:
    """Patients whose first positive COVID result falls in each month (incidence)."""
    rows = _positive_covid(exams.where(F.col("id_paciente").isNotNull() & F.col("dt_coleta").isNotNull()))
    first = rows.groupBy("id_paciente").agg(F.min("dt_coleta").alias("primeiro"))
    return first.groupBy(month_start("primeiro").alias("periodo")).agg(F.count(F.lit(1)).alias("casos_novos"))


NEW_CASES_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', primeiro) AS DATE) AS periodo, count(*) AS casos_novos FROM (
  SELECT id_paciente, min(dt_coleta) AS primeiro FROM exames
  WHERE {POS_COVID_SQL} AND id_paciente IS NOT NULL AND dt_coleta IS NOT NULL GROUP BY 1) GROUP BY 1
"""


def weekly_positive_change(exams: DataFrame) -> DataFrame:
    """Week-over-week change in distinct positive patients, every Monday in range filled.

    The results are read once.  The windows that fill gaps and look back run over one row
    per week, so their task is as small as the calendar.
    """
    rows = _positive_covid(exams.where(F.col("dt_coleta").isNotNull()))
    weekly = rows.groupBy(week_start().alias("semana")).agg(F.countDistinct("id_paciente").alias("casos"))
    last_empty = F.date_sub(F.lead("semana").over(Window.orderBy("semana")), 7)
    filled = (weekly.withColumn("_ate", F.coalesce(last_empty, F.col("semana")))
              .select("semana", "casos", F.explode(F.sequence("semana", "_ate", F.expr("INTERVAL 7 DAYS"))).alias("periodo"))
              .select("periodo", F.when(F.col("periodo") == F.col("semana"), F.col("casos")).otherwise(F.lit(0)).alias("casos_positivos")))
    previous = F.coalesce(F.lag("casos_positivos").over(Window.orderBy("periodo")), F.lit(0))
    return (filled.withColumn("casos_semana_anterior", previous.cast("long"))
            .withColumn("variacao", F.col("casos_positivos") - F.col("casos_semana_anterior")))


WEEKLY_POSITIVE_CHANGE_SQL = f"""
WITH w AS (SELECT {WEEK_SQL} AS periodo, count(DISTINCT id_paciente) AS casos FROM exames
           WHERE {POS_COVID_SQL} AND dt_coleta IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(periodo), max(periodo), INTERVAL 7 DAY)) AS DATE) AS periodo FROM w),
f AS (SELECT cal.periodo, coalesce(w.casos, 0) AS casos_positivos FROM cal LEFT JOIN w USING (periodo))
SELECT a.periodo, a.casos_positivos, coalesce(b.casos_positivos, 0) AS casos_semana_anterior,
       a.casos_positivos - coalesce(b.casos_positivos, 0) AS variacao
FROM f a LEFT JOIN f b ON b.periodo = a.periodo - INTERVAL 7 DAY
"""


def exam_volume_by_origin_month(exams: DataFrame) -> DataFrame:
    """Rows per originating unit and month: all, COVID, and positive COVID rows."""
    return (exams.groupBy("de_origem", month_start().alias("periodo"))
            .agg(F.count(F.lit(1)).alias("quantidade"),
                 F.count_if(F.coalesce(is_covid_exam(), F.lit(False))).alias("quantidade_covid"),
                 F.count_if(is_positive_covid()).alias("positivos_covid")))


EXAM_VOLUME_BY_ORIGIN_MONTH_SQL = f"""
SELECT de_origem, {MONTH_SQL} AS periodo, count(*) AS quantidade,
       count(*) FILTER (WHERE coalesce({COVID_SQL}, false)) AS quantidade_covid,
       count(*) FILTER (WHERE {POS_COVID_SQL}) AS positivos_covid
FROM exames GROUP BY 1, 2
"""


def patient_lab_summary(exams: DataFrame) -> DataFrame:
    """Per patient id of the results: rows, visits, COVID rows, positive rows, date range."""
    return (exams.groupBy("id_paciente")
            .agg(F.count(F.lit(1)).alias("n_exames"),
                 F.countDistinct("id_atendimento").alias("n_atendimentos"),
                 F.count_if(F.coalesce(is_covid_exam(), F.lit(False))).alias("n_covid"),
                 F.count_if(is_positive_covid()).alias("n_positivos"),
                 F.min("dt_coleta").alias("dt_primeira"),
                 F.max("dt_coleta").alias("dt_ultima")))


PATIENT_LAB_SUMMARY_SQL = f"""
SELECT id_paciente, count(*) AS n_exames, count(DISTINCT id_atendimento) AS n_atendimentos,
       count(*) FILTER (WHERE coalesce({COVID_SQL}, false)) AS n_covid,
       count(*) FILTER (WHERE {POS_COVID_SQL}) AS n_positivos, min(dt_coleta) AS dt_primeira,
       max(dt_coleta) AS dt_ultima
FROM exames GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Result texts and arrival
# ---------------------------------------------------------------------------

def classify_results(exams: DataFrame) -> DataFrame:
    """Flag every result as COVID exam or not and as positive or not."""
    return exams.select("id_exame", is_covid_exam().alias("e_covid"), is_positive_result().alias("positivo"))


CLASSIFY_RESULTS_SQL = f"SELECT id_exame, {COVID_SQL} AS e_covid, {POS_SQL} AS positivo FROM exames"


def result_phrase_counts(exams: DataFrame) -> DataFrame:
    """Distinct result texts of COVID exams, their frequency and the rule's verdict."""
    counted = exams.where(is_covid_exam()).groupBy("de_resultado").agg(F.count(F.lit(1)).alias("quantidade"))
    return counted.withColumn("positivo", is_positive_result())


RESULT_PHRASE_COUNTS_SQL = f"""
SELECT de_resultado, count(*) AS quantidade, {POS_SQL} AS positivo FROM exames WHERE {COVID_SQL} GROUP BY de_resultado
"""


def result_arrival_lag(exams: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Arrival delay per collection month, with late and early arrivals counted."""
    lag = lag_hours()
    return (exams.groupBy(month_start().alias("periodo"))
            .agg(F.count(F.lit(1)).alias("quantidade"),
                 F.count_if(lag > F.lit(float(late_after_hours))).alias("atrasados"),
                 F.count_if(lag < F.lit(0.0)).alias("antecipados"),
                 F.avg(lag).alias("lag_medio_horas"),
                 F.max(lag).alias("lag_max_horas")))


RESULT_ARRIVAL_LAG_SQL = f"""
SELECT {MONTH_SQL} AS periodo, count(*) AS quantidade,
       count(*) FILTER (WHERE {LAG_SQL} > 192) AS atrasados,
       count(*) FILTER (WHERE {LAG_SQL} < 0) AS antecipados,
       avg({LAG_SQL}) AS lag_medio_horas, max({LAG_SQL}) AS lag_max_horas
FROM exames GROUP BY 1
"""


COVID_EXAM_SUBSET_SQL = f"SELECT * FROM exames WHERE {COVID_SQL}"

DAILY_EXAMS_WITH_LATENESS_SQL = f"""
SELECT dt_coleta AS dia, count(*) FILTER (WHERE NOT ({LAG_SQL} > 192)) AS no_prazo,
       count(*) FILTER (WHERE {LAG_SQL} > 192) AS atrasados
FROM exames WHERE dt_coleta IS NOT NULL GROUP BY 1
"""


def outcomes_distinct(outcomes: DataFrame) -> DataFrame:
    """Visit outcomes with exact repeated rows removed."""
    return outcomes.distinct()


OUTCOMES_DISTINCT_SQL = "SELECT DISTINCT * FROM desfechos"


# ---------------------------------------------------------------------------
# Outcomes, strains and vaccinations
# ---------------------------------------------------------------------------

def positive_patient_ids(exams: DataFrame) -> DataFrame:
    """Distinct non-NULL patient ids having a positive COVID row."""
    return _positive_covid(exams).where(F.col("id_paciente").isNotNull()).select("id_paciente").distinct()


def positive_patient_outcomes(exams: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct positive patients per outcome text, any visit and date."""
    pairs = outcomes.select("id_paciente", "de_desfecho").distinct()
    return (positive_patient_ids(exams).join(pairs, "id_paciente", "inner")
            .groupBy("de_desfecho").agg(F.countDistinct("id_paciente").alias("pacientes")))


POSITIVE_PATIENT_OUTCOMES_SQL = f"""
SELECT d.de_desfecho, count(DISTINCT d.id_paciente) AS pacientes
FROM desfechos d JOIN (SELECT DISTINCT id_paciente FROM exames WHERE {POS_COVID_SQL}) e ON e.id_paciente = d.id_paciente
GROUP BY 1
"""


def deaths_by_age(exams: DataFrame, patients: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Positive patients and deaths per age at first positive result, with the death share."""
    first = (_positive_covid(exams.where(F.col("id_paciente").isNotNull() & F.col("dt_coleta").isNotNull()))
             .groupBy("id_paciente").agg(F.min("dt_coleta").alias("primeiro")))
    died = (outcomes.where(F.upper(F.trim("de_desfecho")).startswith("ÓBITO"))
            .select("id_paciente").distinct().withColumn("morreu", F.lit(True)))
    people = (first.join(patients.select("id_paciente", "aa_nascimento"), "id_paciente", "inner")
              .join(died, "id_paciente", "left"))
    counted = (people.groupBy(age_at("primeiro").alias("idade"))
               .agg(F.count(F.lit(1)).alias("pacientes"),
                    F.count_if(F.coalesce("morreu", F.lit(False))).alias("obitos")))
    return counted.withColumn("letalidade", F.lit(100.0) * F.col("obitos") / F.col("pacientes"))


DEATHS_BY_AGE_SQL = f"""
WITH f AS (SELECT id_paciente, min(dt_coleta) AS primeiro FROM exames
           WHERE {POS_COVID_SQL} AND id_paciente IS NOT NULL AND dt_coleta IS NOT NULL GROUP BY 1),
d AS (SELECT DISTINCT id_paciente FROM desfechos WHERE starts_with(upper(trim(de_desfecho)), 'ÓBITO'))
SELECT CAST(year(f.primeiro) - p.aa_nascimento AS INTEGER) AS idade, count(*) AS pacientes,
       count(d.id_paciente) AS obitos, 100.0 * count(d.id_paciente) / count(*) AS letalidade
FROM f JOIN pacientes p ON p.id_paciente = f.id_paciente LEFT JOIN d ON d.id_paciente = f.id_paciente
GROUP BY 1
"""


def pcr_serology_concordance(exams: DataFrame, pcr: str = PCR_EXAM, sorologia: str = SEROLOGY_EXAM) -> DataFrame:
    """For patients with both a PCR and a serology row, how often the two agree."""
    name = F.col("de_exame")
    positive = F.coalesce(is_positive_result(), F.lit(False))
    per_patient = (exams.where(name.isin(pcr, sorologia) & F.col("id_paciente").isNotNull())
                   .groupBy("id_paciente")
                   .agg(F.max(name == F.lit(pcr)).alias("tem_pcr"),
                        F.max(name == F.lit(sorologia)).alias("tem_sorologia"),
                        F.max((name == F.lit(pcr)) & positive).alias("pcr_positivo"),
                        F.max((name == F.lit(sorologia)) & positive).alias("sorologia_positivo")))
    return (per_patient.where("tem_pcr AND tem_sorologia")
            .groupBy("pcr_positivo", "sorologia_positivo").agg(F.count(F.lit(1)).alias("pacientes")))


PCR_SEROLOGY_CONCORDANCE_SQL = f"""
WITH p AS (
  SELECT id_paciente, bool_or(de_exame = '{PCR_EXAM}') AS tem_pcr, bool_or(de_exame = '{SEROLOGY_EXAM}') AS tem_sor,
         bool_or(de_exame = '{PCR_EXAM}' AND coalesce({POS_SQL}, false)) AS pcr_positivo,
         bool_or(de_exame = '{SEROLOGY_EXAM}' AND coalesce({POS_SQL}, false)) AS sorologia_positivo
  FROM exames WHERE de_exame IN ('{PCR_EXAM}', '{SEROLOGY_EXAM}') AND id_paciente IS NOT NULL GROUP BY 1)
SELECT pcr_positivo, sorologia_positivo, count(*) AS pacientes FROM p WHERE tem_pcr AND tem_sor GROUP BY 1, 2
"""


def strains_by_month(strains: DataFrame, exams: DataFrame) -> DataFrame:
    """Exams per normalised strain and collection month; repeated strain rows count once."""
    joined = strains.join(exams.select("id_exame", "dt_coleta"), "id_exame", "inner")
    return (joined.groupBy(F.lower(F.trim("cepa")).alias("cepa"), month_start().alias("periodo"))
            .agg(F.countDistinct("id_exame").alias("exames")))


STRAINS_BY_MONTH_SQL = f"""
SELECT lower(trim(c.cepa)) AS cepa, {MONTH_SQL} AS periodo, count(DISTINCT c.id_exame) AS exames
FROM cepacovid c JOIN exames e ON e.id_exame = c.id_exame GROUP BY 1, 2
"""


def strain_share_by_month(strains: DataFrame, exams: DataFrame) -> DataFrame:
    """Each normalised strain's share of the sequenced exams of a collection month.

    Sequenced exams are the distinct exams with a strain row (any strain, NULL included)
    collected in the month; an exam with two strains counts under both, so shares of a
    month can add up to more than 100.
    """
    per_strain = strains_by_month(strains, exams)
    joined = strains.join(exams.select("id_exame", "dt_coleta"), "id_exame", "inner")
    totals = joined.groupBy(month_start().alias("periodo")).agg(F.countDistinct("id_exame").alias("sequenciados"))
    return (per_strain.join(totals, per_strain["periodo"].eqNullSafe(totals["periodo"]), "inner")
            .select(per_strain["periodo"], "cepa", "exames", "sequenciados",
                    (F.lit(100.0) * F.col("exames") / F.col("sequenciados")).alias("percentual")))


STRAIN_SHARE_BY_MONTH_SQL = f"""
WITH j AS (SELECT lower(trim(c.cepa)) AS cepa, {MONTH_SQL} AS periodo, c.id_exame
           FROM cepacovid c JOIN exames e ON e.id_exame = c.id_exame),
s AS (SELECT periodo, cepa, count(DISTINCT id_exame) AS exames FROM j GROUP BY 1, 2),
t AS (SELECT periodo, count(DISTINCT id_exame) AS sequenciados FROM j GROUP BY 1)
SELECT s.periodo, s.cepa, s.exames, t.sequenciados, 100.0 * s.exames / t.sequenciados AS percentual
FROM s JOIN t ON s.periodo IS NOT DISTINCT FROM t.periodo
"""


def vaccination_doses_per_patient(vaccinations: DataFrame) -> DataFrame:
    """Per vaccinated patient: rows, distinct doses and the sorted distinct vaccine names.

    The set of names per patient is bounded by the distinct vaccine names, and
    ``collect_set`` combines map-side, so a patient with many rows stays cheap.
    """
    return (vaccinations.where(F.col("id_paciente").isNotNull())
            .groupBy("id_paciente")
            .agg(F.count(F.lit(1)).alias("n_registros"),
                 F.countDistinct("dose").alias("n_doses"),
                 F.array_sort(F.collect_set("vacina")).alias("vacinas")))


VACCINATION_DOSES_PER_PATIENT_SQL = """
SELECT id_paciente, count(*) AS n_registros, count(DISTINCT dose) AS n_doses,
       coalesce(list_sort(list(DISTINCT vacina) FILTER (WHERE vacina IS NOT NULL)), []) AS vacinas
FROM vacinacaocovid WHERE id_paciente IS NOT NULL GROUP BY 1
"""


def vaccination_positivity(vaccinations: DataFrame, exams: DataFrame) -> DataFrame:
    """Per vaccine: vaccinated patients and how many ever had a positive COVID result."""
    vaccinated = (vaccinations.where(F.col("vacina").isNotNull() & F.col("id_paciente").isNotNull())
                  .select(F.lower(F.trim("vacina")).alias("vacina"), "id_paciente").distinct())
    positives = positive_patient_ids(exams).withColumn("positivo", F.lit(True))
    return (vaccinated.join(positives, "id_paciente", "left")
            .groupBy("vacina")
            .agg(F.count(F.lit(1)).alias("vacinados"),
                 F.count_if(F.coalesce("positivo", F.lit(False))).alias("positivos")))


VACCINATION_POSITIVITY_SQL = f"""
WITH v AS (SELECT DISTINCT lower(trim(vacina)) AS vacina, id_paciente FROM vacinacaocovid
           WHERE vacina IS NOT NULL AND id_paciente IS NOT NULL),
p AS (SELECT DISTINCT id_paciente FROM exames WHERE {POS_COVID_SQL})
SELECT v.vacina, count(*) AS vacinados, count(p.id_paciente) AS positivos
FROM v LEFT JOIN p ON p.id_paciente = v.id_paciente GROUP BY 1
"""


def retest_after_negative(exams: DataFrame, within_days: int = 14) -> DataFrame:
    """Per exam name of a negative result: patients and positive rows that followed it within ``within_days``.

    COVID rows with a patient, a date and a result are ordered per patient by date; a
    negative is a non-positive result.  Each positive row looks back to the patient's
    latest negative on an earlier date (on one date positives sort before negatives, so a
    same-day negative never counts) with the skew-safe ordered scan: no pairs of rows are
    formed, and a patient with many rows is split by day and by blocks of exam ids.  The
    negative's exam name is the group, so the count reads as positives missed by that exam.
    """
    rows = (exams.where(is_covid_exam() & F.col("id_paciente").isNotNull() & F.col("dt_coleta").isNotNull()
                        & F.col("de_resultado").isNotNull())
            .select("id_paciente", "id_exame", "dt_coleta", "de_exame",
                    F.coalesce(is_positive_result(), F.lit(False)).alias("_positivo")))
    rows = rows.withColumns({
        "_tipo": F.when(F.col("_positivo"), F.lit(0)).otherwise(F.lit(1)),
        "_negativo": F.when(~F.col("_positivo"), F.struct(F.col("dt_coleta").alias("dt"), F.col("de_exame").alias("exame"))),
    })
    # Chunks: the day, then the result type and a block of exam ids; both follow the row order, and since
    # exam ids are unique a finest chunk holds at most 2**16 rows of a patient, however many a day has.
    chunks = (F.unix_date("dt_coleta"),
              F.struct(F.col("_tipo"), F.shiftright(F.col("id_exame"), 16)))
    scanned = last_set_before(rows, "id_paciente", ("dt_coleta", "_tipo", "id_exame"), "_negativo", "_antes",
                              chunks)
    hits = scanned.where(F.col("_positivo") & F.col("_antes").isNotNull()
                         & (F.datediff("dt_coleta", F.col("_antes.dt")) <= F.lit(within_days)))
    return (hits.groupBy(F.col("_antes.exame").alias("de_exame"))
            .agg(F.countDistinct("id_paciente").alias("pacientes"), F.count(F.lit(1)).alias("exames_positivos")))


RETEST_AFTER_NEGATIVE_SQL = f"""
WITH r AS (
  SELECT id_paciente, id_exame, dt_coleta, de_exame, coalesce({POS_SQL}, false) AS pos FROM exames
  WHERE {COVID_SQL} AND id_paciente IS NOT NULL AND dt_coleta IS NOT NULL AND de_resultado IS NOT NULL),
s AS (
  SELECT *, last_value(CASE WHEN NOT pos THEN {{'dt': dt_coleta, 'exame': de_exame}} END IGNORE NULLS) OVER (
           PARTITION BY id_paciente ORDER BY dt_coleta, CASE WHEN pos THEN 0 ELSE 1 END, id_exame
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS antes
  FROM r)
SELECT antes.exame AS de_exame, count(DISTINCT id_paciente) AS pacientes, count(*) AS exames_positivos
FROM s WHERE pos AND antes IS NOT NULL AND dt_coleta - antes.dt <= 14 GROUP BY 1
"""


def length_of_stay_by_outcome(outcomes: DataFrame) -> DataFrame:
    """Days from visit to outcome per outcome and visit type, over distinct outcome rows.

    Outcome texts are trimmed and upper-cased so variants of one outcome group together.
    Open visits (no outcome date) and outcomes dated before the visit are counted apart
    and left out of the mean and maximum.
    """
    rows = outcomes.distinct()
    days = F.datediff("dt_desfecho", "dt_atendimento")
    valid = F.col("dt_desfecho").isNotNull() & F.col("dt_atendimento").isNotNull() & (days >= 0)
    return (rows.groupBy(F.upper(F.trim("de_desfecho")).alias("desfecho"), "de_tipo_atendimento")
            .agg(F.count(F.lit(1)).alias("atendimentos"),
                 F.count_if(F.col("dt_desfecho").isNull()).alias("abertos"),
                 F.count_if(F.coalesce(days < 0, F.lit(False))).alias("datas_invertidas"),
                 F.avg(F.when(valid, days)).alias("dias_medio"),
                 F.max(F.when(valid, days)).alias("dias_max")))


LENGTH_OF_STAY_BY_OUTCOME_SQL = """
WITH r AS (SELECT DISTINCT * FROM desfechos),
d AS (SELECT *, dt_desfecho - dt_atendimento AS dias FROM r)
SELECT upper(trim(de_desfecho)) AS desfecho, de_tipo_atendimento, count(*) AS atendimentos,
       count(*) FILTER (WHERE dt_desfecho IS NULL) AS abertos,
       count(*) FILTER (WHERE dias < 0) AS datas_invertidas,
       avg(dias) FILTER (WHERE dias >= 0) AS dias_medio,
       CAST(max(dias) FILTER (WHERE dias >= 0) AS INTEGER) AS dias_max
FROM d GROUP BY 1, 2
"""


def normalized_sex(c: str = "ic_sexo"):
    """Sex trimmed and upper-cased: F, M, another code as 'OUTRO', or NULL."""
    v = F.upper(F.trim(F.col(c)))
    return F.when(v.isin("F", "M"), v).when(v.isNotNull() & (v != F.lit("")), F.lit("OUTRO"))


def positives_by_sex_month(patients: DataFrame, exams: DataFrame) -> DataFrame:
    """Distinct COVID-positive patients per normalised sex and calendar month of collection.

    Positive rows are reduced to distinct (patient, month) pairs before joining the
    patients, so a patient with many rows is combined map-side.
    """
    pairs = _positive_covid(exams).select("id_paciente", month_start().alias("periodo")).distinct()
    joined = pairs.join(patients.select("id_paciente", normalized_sex().alias("sexo")), "id_paciente", "inner")
    return joined.groupBy("sexo", "periodo").agg(F.countDistinct("id_paciente").alias("casos_positivos"))


POSITIVES_BY_SEX_MONTH_SQL = f"""
SELECT CASE WHEN upper(trim(p.ic_sexo)) IN ('F', 'M') THEN upper(trim(p.ic_sexo))
            WHEN p.ic_sexo IS NOT NULL AND trim(p.ic_sexo) <> '' THEN 'OUTRO' END AS sexo,
       {MONTH_SQL} AS periodo, count(DISTINCT e.id_paciente) AS casos_positivos
FROM exames e JOIN pacientes p ON p.id_paciente = e.id_paciente
WHERE {POS_COVID_SQL} GROUP BY 1, 2
"""


def normalized_state(c: str = "cd_uf"):
    """State code trimmed and upper-cased; NULL when missing or blank."""
    v = F.upper(F.trim(F.col(c)))
    return F.when(v != F.lit(""), v)


def positives_by_state_month(patients: DataFrame, exams: DataFrame) -> DataFrame:
    """Distinct COVID-positive patients per patient state (``cd_uf``) and calendar month of collection.

    As for sex, positive rows become distinct (patient, month) pairs before the patient
    join, so the shared id of outside samples collapses map-side; the state is the
    patient's, normalised so that ``sp`` and ``SP`` count together.
    """
    pairs = _positive_covid(exams).select("id_paciente", month_start().alias("periodo")).distinct()
    joined = pairs.join(patients.select("id_paciente", normalized_state().alias("uf")), "id_paciente", "inner")
    return joined.groupBy("uf", "periodo").agg(F.countDistinct("id_paciente").alias("casos_positivos"))


POSITIVES_BY_STATE_MONTH_SQL = f"""
SELECT CASE WHEN trim(p.cd_uf) <> '' THEN upper(trim(p.cd_uf)) END AS uf,
       {MONTH_SQL} AS periodo, count(DISTINCT e.id_paciente) AS casos_positivos
FROM exames e JOIN pacientes p ON p.id_paciente = e.id_paciente
WHERE {POS_COVID_SQL} GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Approximate answers for dashboards
# ---------------------------------------------------------------------------

def approx_positives_by_month(exams: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct positive patients per month (relative error ``rsd``)."""
    return (_positive_covid(exams).groupBy(month_start().alias("periodo"))
            .agg(F.approx_count_distinct("id_paciente", rsd).cast("double").alias("casos_positivos_aprox")))


def approx_patients_per_exam(exams: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per exam name."""
    return (exams.groupBy("de_exame")
            .agg(F.approx_count_distinct("id_paciente", rsd).cast("double").alias("pacientes_aprox")))


def approx_arrival_lag_quantiles(exams: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per collection month.

    ``percentile_approx`` keeps a mergeable summary per group, with a rank error of at most
    ``n / accuracy``; each reported value is a lag that occurs in the group.
    """
    q = F.percentile_approx(lag_hours(), [0.5, 0.9, 0.99], accuracy)
    return (exams.where(F.col("dt_coleta").isNotNull())
            .groupBy(month_start().alias("periodo")).agg(q.alias("q"))
            .select("periodo", F.col("q")[0].alias("p50_horas"), F.col("q")[1].alias("p90_horas"),
                    F.col("q")[2].alias("p99_horas")))


# ---------------------------------------------------------------------------
# Access log
# ---------------------------------------------------------------------------

def audit_log_read(log: DataFrame) -> DataFrame:
    """The access log with its fixed-width padding removed, in id order."""
    return (log.select("id", rtrim_blanks("autor").alias("autor"), "carimbo_de_tempo",
                       rtrim_blanks("operacao").alias("operacao"), rtrim_blanks("tabela").alias("tabela"))
            .orderBy("id"))


AUDIT_LOG_READ_SQL = """
SELECT id, rtrim(autor) AS autor, carimbo_de_tempo, rtrim(operacao) AS operacao, rtrim(tabela) AS tabela
FROM logacesso ORDER BY id
"""


def audit_log_summary(log: DataFrame) -> DataFrame:
    """Changed rows and statements per day, table, operation and author.

    All rows of one statement share its start time, so distinct times count statements.
    """
    return (log.groupBy(F.to_date("carimbo_de_tempo").alias("dia"), rtrim_blanks("tabela").alias("tabela"),
                        rtrim_blanks("operacao").alias("operacao"), rtrim_blanks("autor").alias("autor"))
            .agg(F.count(F.lit(1)).alias("linhas"),
                 F.countDistinct("carimbo_de_tempo").alias("comandos"),
                 F.min("id").alias("primeiro_id"), F.max("id").alias("ultimo_id")))


AUDIT_LOG_SUMMARY_SQL = """
SELECT CAST(carimbo_de_tempo AS DATE) AS dia, rtrim(tabela) AS tabela, rtrim(operacao) AS operacao,
       rtrim(autor) AS autor, count(*) AS linhas, count(DISTINCT carimbo_de_tempo) AS comandos,
       min(id) AS primeiro_id, max(id) AS ultimo_id
FROM logacesso GROUP BY 1, 2, 3, 4
"""
