"""Applying change feeds to the patients and lab-results tables, with trigger semantics.

A feed is a table of events (INSERT, UPDATE, DELETE) in arrival order.  Events are
deduplicated on their event number, normalised (operation trimmed and
upper-cased) and applied as if one at a time in (event time, event number) order:
INSERT needs an absent key, UPDATE and DELETE a present one; refused events change
nothing and are reported with one reason.

Everything is computed set-wise.  For the lab-result feed each event touches one
key, and an event's verdict depends only on the last INSERT or DELETE of its key
before it, which ``sentinela.operators.ordered.last_set_before`` computes as a
skew-safe prefix scan.  For the patient feed an UPDATE may re-key a patient,
which couples two keys; its verdicts are found as the fixpoint of the same scan
(see ``patient_event_verdicts``).

Each apply job writes, under one batch folder, the new table snapshot, the refused
events, the access-log rows and the cascaded child table.  Spark has no
transaction across tables: a retry of the same batch replaces its own folder, and
a single writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions import crypt
from sentinela.functions.rules import derived_secret, is_iso_day, normalized_operation
from sentinela.operators import audit
from sentinela.operators.ordered import day_and_minute, last_set_before
from sentinela.sources import schemas, tables

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"
OPERATIONS = (INSERT, UPDATE, DELETE)
ORDER = ("ts_evento", "nr_evento")


def feed_events(feed: DataFrame) -> DataFrame:
    """One row per event number (redelivered copies are identical) with the normalised operation."""
    return feed.dropDuplicates(["nr_evento"]).withColumn("op", normalized_operation())


def _presence(table: DataFrame, key: str, touched: DataFrame, name: str = "_inicial") -> DataFrame:
    """The keys of ``touched`` present in ``table``, flagged.

    The table's keys are first cut down to the feed's keys by a semi join (the feed's
    key set is small, so Spark can broadcast it once measured), and only that small
    result is deduplicated.
    """
    wanted = touched.where(F.col(key).isNotNull()).select(key).distinct()
    return (table.select(key).join(wanted, key, "left_semi").distinct()
            .withColumn(name, F.lit(True)))


def _ordering() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


# ---------------------------------------------------------------------------
# Lab-result feed
# ---------------------------------------------------------------------------

def exam_row_from_event() -> dict[str, Column]:
    """The ``exames`` columns built from a lab-result event; the arrival time becomes ``ts_recebido``."""
    return {
        "id_exame": F.col("id_exame"),
        "id_paciente": F.col("id_paciente"),
        "id_atendimento": F.col("id_atendimento"),
        "dt_coleta": F.try_to_date(F.col("dt_coleta"), "yyyy-MM-dd"),
        "de_origem": F.col("de_origem"),
        "de_exame": F.col("de_exame"),
        "de_analito": F.col("de_analito"),
        "de_resultado": F.col("de_resultado"),
        "cd_unidade": F.col("cd_unidade"),
        "de_valor_referencia": F.col("de_valor_referencia"),
        "id_hospital": F.col("id_hospital"),
        "ts_recebido": F.col("ts_chegada"),
    }


def exam_event_verdicts(exams: DataFrame, feed: DataFrame) -> DataFrame:
    """Every lab-result event with ``aceito`` and, when refused, ``motivo``."""
    ev = feed_events(feed)
    op = F.col("op")
    valid_op = op.isin(*OPERATIONS)
    day_ok = is_iso_day("dt_coleta")
    candidate = valid_op & F.col("id_exame").isNotNull() & ((op == DELETE) | day_ok)
    ev = ev.withColumns({
        "_candidato": candidate,
        "_marca": F.when(candidate & (op == INSERT), F.lit(True)).when(candidate & (op == DELETE), F.lit(False)),
    })
    ev = ev.join(_presence(exams, "id_exame", ev), "id_exame", "left")
    ev = last_set_before(ev, "id_exame", ORDER, "_marca", "_antes", day_and_minute("ts_evento"))
    prior = F.coalesce(F.col("_antes"), F.col("_inicial"), F.lit(False))
    accepted = F.col("_candidato") & (((op == INSERT) & ~prior) | ((op != INSERT) & prior))
    reason = (F.when(~valid_op, F.lit("operacao_invalida"))
              .when(F.col("id_exame").isNull(), F.lit("chave_nula"))
              .when(op.isin(INSERT, UPDATE) & ~day_ok, F.lit("data_invalida"))
              .when((op == INSERT) & prior, F.lit("chave_existente"))
              .when((op != INSERT) & ~prior, F.lit("chave_inexistente")))
    return ev.withColumns({"aceito": accepted, "motivo": F.when(~accepted, reason)}).drop(
        "_candidato", "_marca", "_inicial", "_antes")


def exam_change_refusals(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(~F.col("aceito")).select("nr_evento", "motivo")


def exams_after_changes(exams: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The results table after all accepted events: the last accepted event of a key decides."""
    accepted = verdicts.where("aceito")
    last = (accepted.groupBy("id_exame")
            .agg(F.max_by(F.struct(*[c.alias(n) for n, c in exam_row_from_event().items() if n != "id_exame"],
                                   F.col("op")), _ordering()).alias("_ultimo")))
    columns = schemas.EXAMES.fieldNames()
    kept = exams.join(last.select("id_exame"), "id_exame", "left_anti").select(*columns)
    written = (last.where(F.col("_ultimo.op") != DELETE)
               .select("id_exame", *[F.col(f"_ultimo.{c}").alias(c) for c in columns if c != "id_exame"]))
    return kept.unionByName(written)


def deleted_exam_ids(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("aceito") & (F.col("op") == DELETE)).select("id_exame").distinct()


def strains_after_exam_changes(strains: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Strain rows left after ON DELETE CASCADE from accepted exam deletions."""
    return strains.join(deleted_exam_ids(verdicts), "id_exame", "left_anti").select(*strains.columns)


@dataclass
class AppliedBatch:
    """Paths and tables written by one applied feed batch."""

    batch_dir: str
    table: DataFrame
    refused: DataFrame
    log: DataFrame
    child: DataFrame


def apply_exam_changes(spark: SparkSession, exams: DataFrame, feed: DataFrame, strains: DataFrame,
                       log: audit.AccessLog, batch_dir: str, actor: str | None = None,
                       at: dt.datetime | None = None) -> AppliedBatch:
    """Apply the lab-result feed: new exams snapshot, refusals, rows appended to the log, and strain cascade."""
    at = at or audit.batch_timestamp(spark)
    verdicts = tables.write_snapshot(exam_event_verdicts(exams, feed), f"{batch_dir}/eventos")
    return AppliedBatch(
        batch_dir,
        tables.write_snapshot(exams_after_changes(exams, verdicts), f"{batch_dir}/exames"),
        tables.write_snapshot(exam_change_refusals(verdicts), f"{batch_dir}/recusados"),
        log.append_events(verdicts.where("aceito"), "exames", F.col("op"), actor, at),
        tables.write_snapshot(strains_after_exam_changes(strains, verdicts), f"{batch_dir}/cepacovid"),
    )


# ---------------------------------------------------------------------------
# Patient feed
# ---------------------------------------------------------------------------

def _patient_touches(patients: DataFrame, events: DataFrame) -> DataFrame:
    """Each candidate event touches its key (role 0); a re-key also touches the new key (role 1).

    ``events`` is the feed after ``feed_events``: one row per event number.
    """
    ev = events
    op = F.col("op")
    candidate = op.isin(*OPERATIONS) & F.col("id_paciente").isNotNull()
    rekey = (op == UPDATE) & F.col("id_paciente_novo").isNotNull()
    ev = ev.where(candidate).withColumn("_rekey", rekey)
    main = ev.select("nr_evento", "ts_evento", "op", "_rekey", F.col("id_paciente").alias("_chave"),
                     F.lit(0).alias("_papel"))
    new = ev.where("_rekey").select("nr_evento", "ts_evento", "op", "_rekey",
                                    F.col("id_paciente_novo").alias("_chave"), F.lit(1).alias("_papel"))
    touches = main.unionByName(new)
    present = _presence(patients, "id_paciente", touches.select(F.col("_chave").alias("id_paciente")))
    return touches.join(present.withColumnRenamed("id_paciente", "_chave"), "_chave", "left")


def _scan_touches(touches: DataFrame, decisions: DataFrame) -> DataFrame:
    """Touches with the presence seen before them and whether their own check passes."""
    t = touches.join(decisions, "nr_evento", "left")
    dec = F.coalesce(F.col("_decisao"), F.lit(False))
    op, role = F.col("op"), F.col("_papel")
    mark = (F.when((role == 0) & (op == INSERT), F.lit(True))
            .when((role == 0) & (op == DELETE), F.lit(False))
            .when((role == 0) & F.col("_rekey") & dec, F.lit(False))
            .when((role == 1) & dec, F.lit(True)))
    t = t.withColumn("_marca", mark)
    t = last_set_before(t, "_chave", ("ts_evento", "nr_evento", "_papel"), "_marca", "_antes",
                        day_and_minute("ts_evento"))
    prior = F.coalesce(F.col("_antes"), F.col("_inicial"), F.lit(False))
    ok = F.when((role == 0) & (op == INSERT), ~prior).when(role == 0, prior).otherwise(~prior)
    return t.withColumns({"_presente_antes": prior, "_ok": ok})


def patient_event_verdicts(spark: SparkSession, patients: DataFrame, feed: DataFrame,
                           work: str) -> tuple[DataFrame, DataFrame]:
    """Verdicts of the patient feed, and the scanned touches behind them.

    A re-key is accepted only if its old key is present and its new key absent, so
    verdicts on two keys depend on each other.  Starting from "every re-key refused",
    the scan is repeated with the re-key verdicts it produced until they stop
    changing.  The verdict of the earliest undecided re-key is final after each
    round, so this ends after at most one round per re-key in a chain of dependent
    re-keys, and the fixpoint equals the one-at-a-time result.  The rounds scan only the
    events of keys that some re-key touches, and each round's verdicts (one row per
    re-key event) are written out to keep the plan short.
    """
    # Redelivered copies are removed once; the touches and the verdicts both read the result.
    events = tables.write_snapshot(feed_events(feed), f"{work}/eventos_unicos")
    touches = tables.write_snapshot(_patient_touches(patients, events), f"{work}/toques")
    decisions = spark.createDataFrame([], "nr_evento long, _decisao boolean")
    # Only keys that some re-key touches can change a re-key verdict; the rounds scan just those.
    coupled_keys = touches.where("_rekey").select("_chave").distinct()
    coupled = touches.join(coupled_keys, "_chave", "left_semi")
    rounds = 0
    has_rekeys = not coupled_keys.isEmpty()
    while has_rekeys:
        scanned = _scan_touches(coupled, decisions)
        new = (scanned.where("_rekey").groupBy("nr_evento").agg(F.bool_and("_ok").alias("_decisao")))
        rounds += 1
        new = tables.write_snapshot(new, f"{work}/decisoes_{rounds}")
        changed = (new.join(decisions.withColumnRenamed("_decisao", "_antiga"), "nr_evento", "left")
                   .where(F.col("_decisao") != F.coalesce(F.col("_antiga"), F.lit(False))).limit(1).count())
        decisions = new
        if changed == 0:
            break
    scanned = tables.write_snapshot(_scan_touches(touches, decisions), f"{work}/toques_finais")
    per_event = scanned.groupBy("nr_evento").agg(
        F.bool_and("_ok").alias("aceito"),
        F.max(F.when(F.col("_papel") == 0, F.col("_presente_antes"))).alias("_presente"),
        F.max(F.when(F.col("_papel") == 1, F.col("_presente_antes"))).alias("_novo_presente"))
    ev = events.join(per_event, "nr_evento", "left")
    op = F.col("op")
    rekey = (op == UPDATE) & F.col("id_paciente_novo").isNotNull()
    accepted = F.coalesce(F.col("aceito"), F.lit(False))
    reason = (F.when(~op.isin(*OPERATIONS), F.lit("operacao_invalida"))
              .when(F.col("id_paciente").isNull(), F.lit("chave_nula"))
              .when(((op == INSERT) & F.col("_presente")) | (rekey & F.col("_novo_presente")),
                    F.lit("chave_existente"))
              .when(op.isin(UPDATE, DELETE) & ~F.col("_presente"), F.lit("chave_inexistente")))
    verdicts = ev.withColumns({"aceito": accepted, "motivo": F.when(~accepted, reason),
                               "_rekey": F.coalesce(rekey, F.lit(False))})
    return verdicts.drop("_presente", "_novo_presente"), scanned


def _resolve_password_sources(spark: SparkSession, scanned: DataFrame, verdicts: DataFrame,
                              patients: DataFrame, work: str) -> DataFrame:
    """The password of every incarnation of a key: (incarnation event number, senha).

    A key's incarnation starts with an accepted INSERT (a fresh hash of the event's
    derived secret) or an accepted re-key onto it (the password of the moved row).
    The moved row's password is that of the old key's incarnation at that moment,
    found by the same prefix scan, and chains of re-keys are resolved by following
    those pointers until each reaches an INSERT or an original row.
    """
    acc = scanned.join(verdicts.select("nr_evento", "aceito"), "nr_evento", "inner")
    starts = F.col("aceito") & (((F.col("_papel") == 0) & (F.col("op") == INSERT)) | (F.col("_papel") == 1))
    acc = acc.withColumn("_inicio", F.when(starts, F.col("nr_evento")))
    acc = last_set_before(acc, "_chave", ("ts_evento", "nr_evento", "_papel"), "_inicio", "_inicio_antes",
                          day_and_minute("ts_evento"))
    inserts = (verdicts.where(F.col("aceito") & (F.col("op") == INSERT))
               .select("nr_evento", crypt.hash_secret(derived_secret()).alias("senha")))
    hashed = tables.write_snapshot(inserts, f"{work}/senhas_inseridas")
    original = patients.select(F.col("id_paciente").alias("_chave"), F.col("senha").alias("_senha_original"))
    # Re-key event -> the incarnation it moved (an event number) or the old key's original row.
    moved = (acc.where(F.col("aceito") & F.col("_rekey") & (F.col("_papel") == 0))
             .join(original, "_chave", "left")
             .select("nr_evento", F.col("_inicio_antes").alias("_fonte"), "_senha_original"))
    nodes = (moved.join(hashed.withColumnRenamed("nr_evento", "_fonte").withColumnRenamed("senha", "_senha_ins"),
                        "_fonte", "left")
             .select("nr_evento", "_fonte",
                     F.when(F.col("_fonte").isNull(), F.col("_senha_original"))
                      .otherwise(F.col("_senha_ins")).alias("senha"),
                     (F.col("_fonte").isNotNull() & F.col("_senha_ins").isNull()).alias("_pendente")))
    rounds = 0
    while True:
        rounds += 1
        nodes = tables.write_snapshot(nodes, f"{work}/fontes_{rounds}")
        if nodes.where("_pendente").limit(1).count() == 0:
            break
        step = nodes.select(F.col("nr_evento").alias("_alvo"), F.col("_fonte").alias("_fonte2"),
                            F.col("senha").alias("_senha2"), F.col("_pendente").alias("_pendente2"))
        nodes = (nodes.join(step, nodes["_fonte"] == step["_alvo"], "left")
                 .select("nr_evento",
                         F.when(F.col("_pendente"), F.col("_fonte2")).otherwise(F.col("_fonte")).alias("_fonte"),
                         F.when(F.col("_pendente"), F.col("_senha2")).otherwise(F.col("senha")).alias("senha"),
                         F.when(F.col("_pendente"), F.col("_pendente2")).otherwise(F.lit(False)).alias("_pendente")))
    return hashed.unionByName(nodes.select("nr_evento", "senha"))


def _ordering_with_role() -> Column:
    return F.struct(F.col("ts_evento"), F.col("nr_evento"), F.col("_papel"))


def patients_after_changes(spark: SparkSession, patients: DataFrame, verdicts: DataFrame, scanned: DataFrame,
                           work: str) -> DataFrame:
    """The patients table after all accepted events of the feed.

    Per touched key, the last accepted touch that sets presence decides whether the key
    remains; its row comes from the last accepted write (INSERT, UPDATE, or a re-key onto
    it), and its password from the incarnation's start (an INSERT or a re-key), or from
    the original row when the key was never re-created.
    """
    columns = schemas.PACIENTES.fieldNames()
    acc = scanned.join(verdicts.where("aceito").select("nr_evento"), "nr_evento", "inner")
    role, op = F.col("_papel"), F.col("op")
    marks = (F.when((role == 0) & (op == INSERT), F.lit(True))
             .when((role == 0) & ((op == DELETE) | F.col("_rekey")), F.lit(False))
             .when(role == 1, F.lit(True)))
    writes = (role == 1) | ((role == 0) & ((op == INSERT) | ((op == UPDATE) & ~F.col("_rekey"))))
    starts = (role == 1) | ((role == 0) & (op == INSERT))
    per_key = (acc.groupBy("_chave")
               .agg(F.max_by(marks, F.when(marks.isNotNull(), _ordering_with_role())).alias("_presente"),
                    F.max_by(F.col("nr_evento"), F.when(writes, _ordering_with_role())).alias("_escrita"),
                    F.max_by(F.col("nr_evento"), F.when(starts, _ordering_with_role())).alias("_inicio")))
    per_key = tables.write_snapshot(per_key, f"{work}/chaves")
    passwords = _resolve_password_sources(spark, scanned, verdicts, patients, work)
    attrs = verdicts.select(F.col("nr_evento").alias("_escrita"), *schemas.PATIENT_ATTRIBUTES)
    original = patients.select(F.col("id_paciente").alias("_chave"), F.col("senha").alias("_o_senha"))
    present = per_key.where(F.coalesce(F.col("_presente"), F.lit(True)))
    rebuilt = (present.join(attrs, "_escrita", "left")
               .join(passwords.withColumnRenamed("nr_evento", "_inicio").withColumnRenamed("senha", "_n_senha"),
                     "_inicio", "left")
               .join(original, "_chave", "left")
               .select(F.col("_chave").alias("id_paciente"), *schemas.PATIENT_ATTRIBUTES,
                       F.when(F.col("_inicio").isNotNull(), F.col("_n_senha"))
                        .otherwise(F.col("_o_senha")).alias("senha")))
    untouched = patients.join(per_key.select(F.col("_chave").alias("id_paciente")), "id_paciente", "left_anti")
    return untouched.select(*columns).unionByName(rebuilt.select(*columns))


def follow_ids(ids: DataFrame, verdicts: DataFrame, deletions: bool, work: str) -> DataFrame:
    """Where each patient id ends after the accepted re-keys: (id_paciente, final, passos, removido).

    Each id follows the re-keys of its key in event order: a re-key moves it to the new key, where the walk
    continues with that key's later events.  With ``deletions``, an accepted DELETE on the way ends the walk and
    marks the id as removed; otherwise deletions are passed over.  ``passos`` counts the changes of id.
    """
    relevant = F.col("_rekey") | (F.col("op") == DELETE) if deletions else F.col("_rekey")
    moves = (verdicts.where(F.col("aceito") & relevant)
             .select(F.col("id_paciente").alias("final"), F.col("id_paciente_novo").alias("_novo"),
                     (F.col("op") == DELETE).alias("_apaga"), _ordering().alias("_quando")))
    touched = ids.where(F.col("id_paciente").isNotNull()).select("id_paciente").distinct().join(
        moves.select(F.col("final").alias("id_paciente")).distinct(), "id_paciente", "left_semi")
    walk = touched.select("id_paciente", F.col("id_paciente").alias("final"),
                          F.lit(None).cast(moves.schema["_quando"].dataType).alias("_desde"),
                          F.lit(0).cast("long").alias("passos"), F.lit(False).alias("removido"))
    rounds = 0
    while True:
        rounds += 1
        nxt = (walk.where(~F.col("removido")).join(moves, "final", "inner")
               .where(F.col("_desde").isNull() | (F.col("_quando") > F.col("_desde")))
               .groupBy("id_paciente")
               .agg(F.min_by(F.struct("_apaga", "_novo", "_quando"), F.col("_quando")).alias("_passo")))
        moved = F.coalesce(~F.col("_passo._apaga"), F.lit(False))
        stepped = (walk.join(nxt, "id_paciente", "left")
                   .select("id_paciente", F.when(moved, F.col("_passo._novo")).otherwise(F.col("final")).alias("final"),
                           F.coalesce(F.col("_passo._quando"), F.col("_desde")).alias("_desde"),
                           (F.col("passos") + moved.cast("long")).alias("passos"),
                           (F.col("removido") | F.coalesce(F.col("_passo._apaga"), F.lit(False))).alias("removido"),
                           moved.alias("_andou")))
        stepped = tables.write_snapshot(stepped, f"{work}/ids_{rounds}")
        walk = stepped.drop("_andou")
        if stepped.where("_andou").isEmpty():
            return walk.drop("_desde")


def vaccinations_after_patient_changes(vaccinations: DataFrame, verdicts: DataFrame, work: str) -> DataFrame:
    """Vaccination rows after ON DELETE / ON UPDATE CASCADE from the accepted patient events."""
    mapped = vaccinations.join(follow_ids(vaccinations, verdicts, True, work), "id_paciente", "left")
    return (mapped.where(~F.coalesce(F.col("removido"), F.lit(False)))
            .select(F.coalesce(F.col("final"), F.col("id_paciente")).alias("id_paciente"), "vacina", "dose"))


def apply_patient_changes(spark: SparkSession, patients: DataFrame, feed: DataFrame, vaccinations: DataFrame,
                          log: audit.AccessLog, batch_dir: str, actor: str | None = None,
                          at: dt.datetime | None = None) -> AppliedBatch:
    """Apply the patient feed: new patients snapshot, refusals, rows appended to the log, and vaccination cascade."""
    at = at or audit.batch_timestamp(spark)
    work = f"{batch_dir}/_trabalho"
    verdicts, scanned = patient_event_verdicts(spark, patients, feed, work)
    verdicts = tables.write_snapshot(verdicts, f"{batch_dir}/eventos")
    return AppliedBatch(
        batch_dir,
        tables.write_snapshot(patients_after_changes(spark, patients, verdicts, scanned, work),
                              f"{batch_dir}/pacientes"),
        tables.write_snapshot(verdicts.where(~F.col("aceito")).select("nr_evento", "motivo"),
                              f"{batch_dir}/recusados"),
        log.append_events(verdicts.where("aceito"), "pacientes", F.col("op"), actor, at),
        tables.write_snapshot(vaccinations_after_patient_changes(vaccinations, verdicts, work),
                              f"{batch_dir}/vacinacaocovid"),
    )


# DuckDB statements of the lab-result feed's results: each event sees the last INSERT or
# DELETE of its key before it (or the key's presence in exames), as a window over the key.
_EXAM_VERDICTS_SQL = """
WITH ev AS (
  SELECT *, upper(trim(operacao)) AS op,
         coalesce(length(dt_coleta) = 10 AND regexp_full_match(dt_coleta, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(dt_coleta, '%Y-%m-%d') IS NOT NULL, false) AS dia_ok
  FROM (SELECT DISTINCT ON (nr_evento) * FROM exames_mudancas ORDER BY nr_evento)),
marked AS (
  SELECT *, op IN ('INSERT', 'UPDATE', 'DELETE') AND id_exame IS NOT NULL AND (op = 'DELETE' OR dia_ok) AS cand
  FROM ev),
scanned AS (
  SELECT *, coalesce(last_value(CASE WHEN cand AND op = 'INSERT' THEN true WHEN cand AND op = 'DELETE' THEN false END
                                IGNORE NULLS) OVER (PARTITION BY id_exame ORDER BY ts_evento, nr_evento
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     id_exame IN (SELECT id_exame FROM exames)) AS antes
  FROM marked),
verdicts AS (
  SELECT *, cand AND ((op = 'INSERT' AND NOT antes) OR (op <> 'INSERT' AND antes)) AS aceito,
         CASE WHEN op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'operacao_invalida'
              WHEN id_exame IS NULL THEN 'chave_nula'
              WHEN op IN ('INSERT', 'UPDATE') AND NOT dia_ok THEN 'data_invalida'
              WHEN op = 'INSERT' AND antes THEN 'chave_existente'
              WHEN op <> 'INSERT' AND NOT antes THEN 'chave_inexistente' END AS motivo
  FROM scanned)
"""

EXAM_CHANGE_VALIDATION_SQL = _EXAM_VERDICTS_SQL + "SELECT nr_evento, motivo FROM verdicts WHERE NOT aceito\n"

EXAM_CHANGES_APPLY_SQL = _EXAM_VERDICTS_SQL + """,
last AS (
  SELECT id_exame, arg_max(v, (ts_evento, nr_evento)) AS v FROM (
    SELECT id_exame, ts_evento, nr_evento,
           {'op': op, 'id_paciente': id_paciente, 'id_atendimento': id_atendimento,
            'dt_coleta': CAST(dt_coleta AS DATE), 'de_origem': de_origem, 'de_exame': de_exame,
            'de_analito': de_analito, 'de_resultado': de_resultado, 'cd_unidade': cd_unidade,
            'de_valor_referencia': de_valor_referencia, 'id_hospital': id_hospital, 'ts_recebido': ts_chegada} AS v
    FROM verdicts WHERE aceito) GROUP BY id_exame)
SELECT * FROM exames WHERE id_exame NOT IN (SELECT id_exame FROM last)
UNION ALL
SELECT id_exame, v.id_paciente, v.id_atendimento, v.dt_coleta, v.de_origem, v.de_exame, v.de_analito,
       v.de_resultado, v.cd_unidade, v.de_valor_referencia, v.id_hospital, v.ts_recebido
FROM last WHERE v.op <> 'DELETE'
"""

STRAIN_CASCADE_SQL = _EXAM_VERDICTS_SQL + """
SELECT * FROM cepacovid WHERE id_exame IS NULL
   OR id_exame NOT IN (SELECT id_exame FROM verdicts WHERE aceito AND op = 'DELETE')
"""
