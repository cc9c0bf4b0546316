"""Audited changes that span several tables: erasures, repeated outcomes, re-keyed histories.

Each job writes new snapshots under one batch folder, leaves its input as it is, and
appends one row per changed row of an audited table to the access log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.rules import normalized_operation, rtrim_blanks
from sentinela.operators import audit
from sentinela.operators.constraints import any_null, cascade_delete, rule_rows, too_wide
from sentinela.operators.skew import salted_join
from sentinela.plans import feeds
from sentinela.sources import schemas, tables


def remove_repeated_outcomes(outcomes: DataFrame, log: audit.AccessLog, batch_dir: str, actor: str | None = None,
                             at: dt.datetime | None = None) -> DataFrame:
    """Keep one of every set of equal outcome rows; returns the log rows, one per deleted row.

    Rows that differ in any column, such as a visit's revised outcome, all stay.
    """
    at = at or audit.batch_timestamp(outcomes.sparkSession)
    kept = tables.write_snapshot(outcomes.distinct(), f"{batch_dir}/desfechos")
    return log.append([("desfechos", feeds.DELETE, outcomes.count() - kept.count())], actor, at)


def erase_patients(feed: DataFrame, patients: DataFrame, exams: DataFrame, outcomes: DataFrame, vaccinations: DataFrame,
                   strains: DataFrame, log: audit.AccessLog, batch_dir: str, actor: str | None = None,
                   at: dt.datetime | None = None) -> DataFrame:
    """Erase every patient that the feed asks to delete from all tables, and report the rows removed per patient.

    A strain row goes with its exam.  Rows are counted per patient before they are joined to
    the patients to erase, and a patient with very many rows is spread over several tasks
    while the remaining rows are written.
    """
    at = at or audit.batch_timestamp(feed.sparkSession)
    key = ["id_paciente"]
    wanted = feed.where((normalized_operation() == feeds.DELETE) & F.col("id_paciente").isNotNull()).select(*key).distinct()
    wanted = tables.write_snapshot(wanted, f"{batch_dir}/pedidos")
    report = wanted
    for name, column, table in (("pacientes", "n_pacientes", patients), ("exames", "n_exames", exams),
                                ("desfechos", "n_desfechos", outcomes), ("vacinacaocovid", "n_vacinacoes", vaccinations)):
        tables.write_snapshot(salted_join(table, wanted, key, "left_anti").select(*table.columns), f"{batch_dir}/{name}")
        report = report.join(table.groupBy(*key).agg(F.count(F.lit(1)).alias(column)), key, "left")
    # Only exams with a strain row matter here, so the others never move.
    sequenced = exams.select("id_exame", "id_paciente").join(strains.select("id_exame").distinct(), "id_exame", "left_semi")
    gone = tables.write_snapshot(sequenced.join(wanted, key, "left_semi").distinct(), f"{batch_dir}/exames_com_cepa")
    tables.write_snapshot(cascade_delete(strains, gone, ["id_exame"]), f"{batch_dir}/cepacovid")
    report = report.join(strains.join(gone, "id_exame").groupBy(*key).agg(F.count(F.lit(1)).alias("n_cepas")), key, "left")
    counts = ["n_pacientes", "n_exames", "n_desfechos", "n_vacinacoes", "n_cepas"]
    report = tables.write_snapshot(report.select(*key, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]),
                                   f"{batch_dir}/relatorio")
    total = report.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts[:3]]).first()
    log.append([("pacientes", feeds.DELETE, total[0]), ("exames", feeds.DELETE, total[1]), ("desfechos", feeds.DELETE, total[2])], actor, at)
    return report


PATIENT_ERASURE_SQL = """
WITH w AS (SELECT DISTINCT id_paciente FROM pacientes_mudancas WHERE upper(trim(operacao)) = 'DELETE' AND id_paciente IS NOT NULL)
SELECT id_paciente, (SELECT count(*) FROM pacientes t WHERE t.id_paciente = w.id_paciente) AS n_pacientes,
       (SELECT count(*) FROM exames t WHERE t.id_paciente = w.id_paciente) AS n_exames,
       (SELECT count(*) FROM desfechos t WHERE t.id_paciente = w.id_paciente) AS n_desfechos,
       (SELECT count(*) FROM vacinacaocovid t WHERE t.id_paciente = w.id_paciente) AS n_vacinacoes,
       (SELECT count(*) FROM cepacovid c WHERE c.id_exame IN
         (SELECT id_exame FROM exames t WHERE t.id_paciente = w.id_paciente)) AS n_cepas
FROM w
"""


def rekey_histories(spark: SparkSession, feed: DataFrame, patients: DataFrame, exams: DataFrame, outcomes: DataFrame,
                    log: audit.AccessLog, batch_dir: str, actor: str | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Carry patients' changed ids over to their exams and outcomes, so that no history is orphaned.

    Accepted re-keys are followed in event order, chains included; deletions leave the rows
    alone.  Returns every id that ends as another one, with its rows in both tables.  The
    log gets one row for every row and change of id.
    """
    at = at or audit.batch_timestamp(spark)
    work = f"{batch_dir}/_trabalho"
    verdicts, _ = feeds.patient_event_verdicts(spark, patients, feed, work)
    verdicts = tables.write_snapshot(verdicts, f"{batch_dir}/eventos")
    rows = None
    for table, column in ((exams, "n_exames"), (outcomes, "n_desfechos")):
        counted = table.groupBy("id_paciente").agg(F.count(F.lit(1)).alias("n")).withColumn("coluna", F.lit(column))
        rows = counted if rows is None else rows.unionByName(counted)
    final = feeds.follow_ids(rows, verdicts, False, work).where("passos > 0")
    moved = tables.write_snapshot(rows.join(final, "id_paciente"), f"{batch_dir}/ids_trocados")
    changed = final.where("final <> id_paciente").select("id_paciente", "final")
    for name, table in (("exames", exams), ("desfechos", outcomes)):
        carried = salted_join(table, changed, ["id_paciente"], "left")
        tables.write_snapshot(carried.withColumn("id_paciente", F.coalesce("final", "id_paciente")).select(*table.columns), f"{batch_dir}/{name}")
    updates = {r["coluna"]: r["n"] for r in moved.groupBy("coluna").agg(F.sum(F.col("n") * F.col("passos")).alias("n")).collect()}
    log.append([("exames", feeds.UPDATE, updates.get("n_exames", 0)), ("desfechos", feeds.UPDATE, updates.get("n_desfechos", 0))], actor, at)
    count = lambda c: F.coalesce(F.sum(F.when(F.col("coluna") == c, F.col("n"))), F.lit(0)).alias(c)
    return (moved.where("final <> id_paciente").groupBy("id_paciente", F.col("final").alias("id_final"))
            .agg(count("n_exames"), count("n_desfechos")))


def audited_mutations(spark: SparkSession, exam_feed: DataFrame, patient_feed: DataFrame, exams: DataFrame, patients: DataFrame,
                      outcomes: DataFrame, vaccinations: DataFrame, strains: DataFrame, log: audit.AccessLog, batch_dir: str,
                      actor: str | None = None) -> DataFrame:
    """Apply both change feeds and remove repeated outcomes, each as one logged batch; returns the whole log."""
    feeds.apply_exam_changes(spark, exams, exam_feed, strains, log, f"{batch_dir}/1_exames", actor)
    feeds.apply_patient_changes(spark, patients, patient_feed, vaccinations, log, f"{batch_dir}/2_pacientes", actor)
    remove_repeated_outcomes(outcomes, log, f"{batch_dir}/3_desfechos", actor)
    texts = ("autor", "operacao", "tabela")
    return log.read().select(*[rtrim_blanks(c).alias(c) if c in texts else F.col(c) for c in audit.LOG_COLUMNS])


def access_log_violations(log: DataFrame) -> DataFrame:
    """Log rows with each declared rule that they break: required columns, text widths, and a unique id."""
    repeated = (log.where(F.col("id").isNotNull()).groupBy("id").count().where("count > 1")
                .select("id", F.lit(True).alias("_repetida")))
    flagged = salted_join(log, repeated, ["id"], "left")
    broken = rule_rows(flagged, [("nulo", any_null(schemas.REQUIRED["logacesso"])), ("largura", too_wide(schemas.WIDTHS["logacesso"])),
                                 ("chave_repetida", F.col("_repetida"))])
    return broken.select(*audit.LOG_COLUMNS, "motivo")


ACCESS_LOG_VALIDATION_SQL = """
SELECT *, 'nulo' AS motivo FROM logacesso WHERE id IS NULL OR autor IS NULL OR carimbo_de_tempo IS NULL OR operacao IS NULL OR tabela IS NULL
UNION ALL SELECT *, 'largura' FROM logacesso WHERE length(rtrim(autor)) > 50 OR length(rtrim(operacao)) > 8 OR length(rtrim(tabela)) > 30
UNION ALL SELECT *, 'chave_repetida' FROM logacesso WHERE id IN (SELECT id FROM logacesso GROUP BY id HAVING count(*) > 1)
"""
