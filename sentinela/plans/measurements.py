"""Measured values: results against their reference range, and analyte levels by COVID status.

Each ``*_SQL`` constant states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.measures import NUMBER, number, reference_range
from sentinela.functions.rules import is_positive_covid
from sentinela.plans.analyses import POS_COVID_SQL


def results_against_reference_range(exams: DataFrame) -> DataFrame:
    """Every numeric result placed below, within or above the reference range recorded with it.

    Results that are no number, or whose range can't be read, give no row.
    """
    low, high, open_end = reference_range("de_valor_referencia")
    read = exams.select("id_exame", number("de_resultado").alias("valor"), low.alias("minimo"), high.alias("maximo"),
                        open_end.alias("_aberto"))
    above = (F.col("valor") > F.col("maximo")) | (F.col("_aberto") & (F.col("valor") == F.col("maximo")))
    place = (F.when(F.col("valor") < F.col("minimo"), F.lit("abaixo")).when(above, F.lit("acima"))
             .otherwise(F.lit("dentro")))
    return (read.where(F.col("valor").isNotNull() & F.col("maximo").isNotNull())
            .select("id_exame", "valor", "minimo", "maximo", place.alias("situacao")))


_VALUE_SQL = "CAST(replace(replace({t}, '.', ''), ',', '.') AS DOUBLE)"
_IS_NUMBER_SQL = f"regexp_full_match(trim(de_resultado), '{NUMBER}')"

RESULTS_AGAINST_REFERENCE_RANGE_SQL = f"""
WITH r AS (
  SELECT id_exame, trim(de_resultado) AS r, lower(trim(de_valor_referencia)) AS v FROM exames WHERE {_IS_NUMBER_SQL}),
n AS (
  SELECT id_exame, {_VALUE_SQL.format(t='r')} AS valor, starts_with(v, 'inferior') AS aberto,
         CASE WHEN NOT starts_with(v, 'inferior') THEN {_VALUE_SQL.format(t="split_part(v, ' a ', 1)")} END AS minimo,
         {_VALUE_SQL.format(t="split_part(v, ' a ', 2)")} AS maximo
  FROM r WHERE regexp_full_match(v, '({NUMBER}|inferior) a {NUMBER}'))
SELECT id_exame, valor, minimo, maximo,
       CASE WHEN valor < minimo THEN 'abaixo' WHEN valor > maximo OR aberto AND valor = maximo THEN 'acima'
            ELSE 'dentro' END AS situacao
FROM n WHERE minimo IS NULL OR minimo <= maximo
"""


def analyte_levels_by_covid_status(exams: DataFrame) -> DataFrame:
    """Level of every analyte and unit, for patients who ever tested COVID-positive and for all others.

    Results are first summed per patient, analyte and unit, so that a patient with very many
    results brings few rows to the join that tells the two groups apart.
    """
    known = exams.where(F.col("id_paciente").isNotNull())
    value = number("de_resultado")
    per_patient = (known.where(F.col("de_analito").isNotNull())
                   .groupBy("id_paciente", F.lower(F.trim("de_analito")).alias("analito"), "cd_unidade")
                   .agg(F.count(value).alias("_n"), F.count(F.lit(1)).alias("_linhas"), F.sum(value).alias("_soma"),
                        F.min(value).alias("_min"), F.max(value).alias("_max")))
    positive = (known.where(is_positive_covid()).select("id_paciente").distinct()
                .withColumn("_positivo", F.lit(True)))
    return (per_patient.join(positive, "id_paciente", "left")
            .groupBy("analito", "cd_unidade", F.coalesce("_positivo", F.lit(False)).alias("covid_positivo"))
            .agg(F.sum("_n").alias("n_numericos"), (F.sum("_linhas") - F.sum("_n")).alias("n_outros"),
                 F.try_divide(F.sum("_soma"), F.sum("_n")).alias("media"),
                 F.min("_min").alias("minimo"), F.max("_max").alias("maximo")))


ANALYTE_LEVELS_BY_COVID_STATUS_SQL = f"""
WITH p AS (SELECT DISTINCT id_paciente FROM exames WHERE {POS_COVID_SQL}),
v AS (
  SELECT lower(trim(e.de_analito)) AS analito, e.cd_unidade, p.id_paciente IS NOT NULL AS covid_positivo,
         CASE WHEN {_IS_NUMBER_SQL} THEN {_VALUE_SQL.format(t='trim(de_resultado)')} END AS valor
  FROM exames e LEFT JOIN p ON p.id_paciente = e.id_paciente
  WHERE e.id_paciente IS NOT NULL AND e.de_analito IS NOT NULL)
SELECT analito, cd_unidade, covid_positivo, count(valor) AS n_numericos, count(*) - count(valor) AS n_outros,
       avg(valor) AS media, min(valor) AS minimo, max(valor) AS maximo
FROM v GROUP BY 1, 2, 3
"""
