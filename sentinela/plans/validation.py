"""Constraint checks on the candidate batches and validated loads.

The vaccination and strain tables are declared with NOT NULL columns, a one-character
dose and foreign keys; strains are meant to point at positive COVID exams only.
A batch is appended only when it breaks no rule; otherwise nothing of it is
written and its violations are kept as a quarantine table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.rules import is_positive_covid
from sentinela.operators import constraints as C
from sentinela.operators.skew import salted_join
from sentinela.plans.analyses import POS_COVID_SQL
from sentinela.sources import schemas, tables


def check_not_null_vaccinations(vaccinations: DataFrame) -> DataFrame:
    return C.check_not_null(vaccinations, schemas.REQUIRED["vacinacaocovid"])


CHECK_NOT_NULL_VACCINATIONS_SQL = """
SELECT * FROM vacinacaocovid WHERE id_paciente IS NULL OR vacina IS NULL OR dose IS NULL
"""


def check_length_doses(vaccinations: DataFrame) -> DataFrame:
    return C.check_length(vaccinations, schemas.WIDTHS["vacinacaocovid"])


CHECK_LENGTH_DOSES_SQL = "SELECT * FROM vacinacaocovid WHERE length(rtrim(dose)) > 1"


def check_foreign_key_vaccinations(vaccinations: DataFrame, patients: DataFrame) -> DataFrame:
    return C.check_foreign_key(vaccinations, patients, ["id_paciente"])


CHECK_FOREIGN_KEY_VACCINATIONS_SQL = """
SELECT * FROM vacinacaocovid v WHERE id_paciente IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pacientes p WHERE p.id_paciente = v.id_paciente)
"""


def check_foreign_key_strains(strains: DataFrame, exams: DataFrame) -> DataFrame:
    return C.check_foreign_key(strains, exams, ["id_exame"])


CHECK_FOREIGN_KEY_STRAINS_SQL = """
SELECT * FROM cepacovid c WHERE id_exame IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM exames e WHERE e.id_exame = c.id_exame)
"""


def check_foreign_key_exams(exams: DataFrame, patients: DataFrame) -> DataFrame:
    """Exams whose patient is missing; a patient holding many exams is salted across tasks."""
    child = exams.select("id_exame", "id_paciente").where(F.col("id_paciente").isNotNull())
    keys = patients.select("id_paciente").distinct()
    return salted_join(child, keys, ["id_paciente"], "left_anti").select("id_exame", "id_paciente")


CHECK_FOREIGN_KEY_EXAMS_SQL = """
SELECT id_exame, id_paciente FROM exames e WHERE id_paciente IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pacientes p WHERE p.id_paciente = e.id_paciente)
"""


def positive_covid_exam_ids(exams: DataFrame) -> DataFrame:
    return exams.where(is_positive_covid()).select("id_exame")


def check_strain_positive(strains: DataFrame, exams: DataFrame) -> DataFrame:
    """Strain rows not pointing at a positive COVID exam: NULL ids, orphans and the rest."""
    positive = C.asked_for(positive_covid_exam_ids(exams), strains, ["id_exame"])
    return strains.join(positive, "id_exame", "left_anti").select(*strains.columns)


CHECK_STRAIN_POSITIVE_SQL = f"""
SELECT * FROM cepacovid c WHERE id_exame IS NULL OR NOT EXISTS (
  SELECT 1 FROM exames e WHERE e.id_exame = c.id_exame AND {POS_COVID_SQL})
"""


def check_primary_key_outcomes(outcomes: DataFrame) -> DataFrame:
    return C.check_primary_key(outcomes, schemas.KEYS["desfechos"])


CHECK_PRIMARY_KEY_OUTCOMES_SQL = """
WITH r AS (SELECT *, count(*) AS n FROM desfechos GROUP BY ALL)
SELECT id_paciente, id_atendimento, CAST(sum(n) AS BIGINT) AS n_linhas, count(*) AS n_distintas FROM r
GROUP BY 1, 2 HAVING sum(n) > 1 OR id_paciente IS NULL OR id_atendimento IS NULL
"""


# ---------------------------------------------------------------------------
# Batches validated before they are appended
# ---------------------------------------------------------------------------

def vaccination_violations(batch: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per (batch row, rule broken): 'nulo', 'largura', 'orfao'."""
    keys = patients.select("id_paciente").distinct().withColumn("_existe", F.lit(True))
    flagged = batch.join(keys, "id_paciente", "left")
    rules = [
        ("nulo", C.any_null(schemas.REQUIRED["vacinacaocovid"])),
        ("largura", C.too_wide(schemas.WIDTHS["vacinacaocovid"])),
        ("orfao", F.col("id_paciente").isNotNull() & F.col("_existe").isNull()),
    ]
    return C.rule_rows(flagged, rules).select("id_paciente", "vacina", "dose", "motivo")


VACCINATION_BATCH_VALIDATION_SQL = """
SELECT id_paciente, vacina, dose, 'nulo' AS motivo FROM vacinacaocovid
WHERE id_paciente IS NULL OR vacina IS NULL OR dose IS NULL
UNION ALL SELECT id_paciente, vacina, dose, 'largura' FROM vacinacaocovid WHERE length(rtrim(dose)) > 1
UNION ALL SELECT id_paciente, vacina, dose, 'orfao' FROM vacinacaocovid v WHERE id_paciente IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pacientes p WHERE p.id_paciente = v.id_paciente)
"""


def strain_violations(batch: DataFrame, exams: DataFrame) -> DataFrame:
    """One row per (batch row, rule broken): 'nulo', 'orfao', 'nao_positivo'."""
    facts = (exams.select("id_exame", is_positive_covid().alias("_positivo"))
             .join(batch.select("id_exame").distinct(), "id_exame", "left_semi"))
    flagged = batch.join(facts, "id_exame", "left")
    rules = [
        ("nulo", C.any_null(schemas.REQUIRED["cepacovid"])),
        ("orfao", F.col("id_exame").isNotNull() & F.col("_positivo").isNull()),
        ("nao_positivo", F.col("_positivo") == F.lit(False)),
    ]
    return C.rule_rows(flagged, rules).select("id_exame", "cepa", "motivo")


STRAIN_BATCH_VALIDATION_SQL = f"""
WITH f AS (SELECT id_exame, {POS_COVID_SQL} AS pos FROM exames)
SELECT id_exame, cepa, 'nulo' AS motivo FROM cepacovid WHERE id_exame IS NULL OR cepa IS NULL
UNION ALL SELECT c.id_exame, c.cepa, 'orfao' FROM cepacovid c LEFT JOIN f USING (id_exame)
  WHERE c.id_exame IS NOT NULL AND f.pos IS NULL
UNION ALL SELECT c.id_exame, c.cepa, 'nao_positivo' FROM cepacovid c JOIN f USING (id_exame) WHERE NOT f.pos
"""


def append_if_clean(spark: SparkSession, batch: DataFrame, violations: DataFrame, target_path: str,
                    quarantine_path: str) -> tuple[bool, DataFrame]:
    """Keep the violations as a quarantine table and append the batch only if there are none.

    Returns whether the batch was accepted, and the quarantine table read back.
    """
    quarantine = tables.write_snapshot(violations, quarantine_path)
    accepted = quarantine.isEmpty()
    if accepted:
        batch.write.mode("append").parquet(target_path)
    return accepted, quarantine


def validate_and_append(spark: SparkSession, batch: DataFrame, violations: DataFrame, run_dir: str,
                        table: str, schema) -> DataFrame:
    """Create the target table if needed, then append the batch only when it is clean.

    Each call keeps its violations in a quarantine folder of its own, so the quarantine
    of earlier batches is never overwritten.
    """
    target = f"{run_dir}/{table}"
    if not tables.path_exists(spark, target):
        tables.create_table(spark, target, schema)
    _, quarantine = append_if_clean(spark, batch, violations, target,
                                    f"{run_dir}/{table}_quarentena/lote={uuid.uuid4().hex}")
    return quarantine


# ---------------------------------------------------------------------------
# Validated load of the results table
# ---------------------------------------------------------------------------

SENT_KEYS = 300_000  # keys that may be sent to every task; they take up to about 60 MB there


def mark_keys(exams: DataFrame, keys: DataFrame, mark: str) -> DataFrame:
    """Exams with a ``mark`` column that is true where the row has one of the stored ``keys``, else NULL.

    The keys are sent to the exams, which stay where they are.  Only for more keys than a task
    should hold do the exams move, a key with many rows in parts.
    """
    marked = keys.withColumn(mark, F.lit(True))
    if keys.count() <= SENT_KEYS:
        return exams.join(F.broadcast(marked), keys.columns, "left")
    return salted_join(exams, marked, keys.columns, "left")


def exam_ingest_rules(exams: DataFrame, patients: DataFrame, run_dir: str) -> DataFrame:
    """Exams with a ``motivos`` array of the rules each row breaks.

    The keys that break a rule are found on the key columns alone and stored under ``run_dir``.
    All patients are never sent to every task: there may be many more of them than unknown ones.
    """
    repeated = (exams.where(F.col("id_exame").isNotNull()).groupBy("id_exame").count()
                .where(F.col("count") > 1).select("id_exame"))
    unknown = (exams.where(F.col("id_paciente").isNotNull()).select("id_paciente").distinct()
               .join(patients.select("id_paciente").hint("merge"), "id_paciente", "left_anti"))
    flagged = mark_keys(exams, tables.write_snapshot(repeated, f"{run_dir}/exames_repetidos"), "_repetida")
    flagged = mark_keys(flagged, tables.write_snapshot(unknown, f"{run_dir}/pacientes_inexistentes"), "_inexistente")
    rules = [
        ("chave_nula", F.col("id_exame").isNull()),
        ("chave_repetida", F.col("_repetida").isNotNull()),
        ("paciente_nulo", F.col("id_paciente").isNull()),
        ("paciente_inexistente", F.col("_inexistente").isNotNull()),
        ("data_nula", F.col("dt_coleta").isNull()),
    ]
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return flagged.select(*exams.columns, F.filter(names, lambda x: x.isNotNull()).alias("motivos"))


def exam_ingest(spark: SparkSession, exams_path: str, patients: DataFrame, run_dir: str) -> DataFrame:
    """Load exams with the declared schema, write clean and quarantined rows, return the violations."""
    exams = tables.read_declared(spark, exams_path, schemas.EXAMES)
    checked = exam_ingest_rules(exams, patients, run_dir)
    staged = tables.write_snapshot(checked, f"{run_dir}/exames_verificados")
    tables.write_snapshot(staged.where(F.size("motivos") == 0).drop("motivos"), f"{run_dir}/exames")
    tables.write_snapshot(staged.where(F.size("motivos") > 0), f"{run_dir}/exames_quarentena")
    return staged.select("id_exame", F.explode("motivos").alias("motivo"))


EXAM_INGEST_VALIDATION_SQL = """
SELECT id_exame, 'chave_nula' AS motivo FROM exames WHERE id_exame IS NULL
UNION ALL SELECT id_exame, 'chave_repetida' FROM exames WHERE id_exame IN (
  SELECT id_exame FROM exames WHERE id_exame IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT id_exame, 'paciente_nulo' FROM exames WHERE id_paciente IS NULL
UNION ALL SELECT id_exame, 'paciente_inexistente' FROM exames e WHERE id_paciente IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pacientes p WHERE p.id_paciente = e.id_paciente)
UNION ALL SELECT id_exame, 'data_nula' FROM exames WHERE dt_coleta IS NULL
"""
