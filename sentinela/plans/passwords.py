"""Patient passwords: backfill, verification, the insert trigger, and consistency checks.

A patient's derived secret is the id, sex and birth year concatenated (NULL parts
skipped).  Hashes are md5-crypt with a fresh random salt, computed on the
executors through ``reflect`` (see ``sentinela.functions.crypt``).  Because each
evaluation of a salted plan draws new salts, every job that stores hashes writes
them once and returns the table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions import crypt
from sentinela.functions.rules import derived_secret, normalized_operation
from sentinela.operators import audit, changes
from sentinela.sources import schemas, tables

WRONG_SECRET = "senha errada"


def spread_for_hashing(df: DataFrame) -> DataFrame:
    """Deal rows out evenly before they are hashed, which takes far longer than moving them."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def add_password_column(patients: DataFrame) -> DataFrame:
    """Give the table a STRING ``senha`` column, NULL where no value exists yet."""
    return changes.add_column(patients, "senha", T.StringType())


def drop_password_column(patients: DataFrame, out_path: str) -> DataFrame:
    """Undo of the password column, written as a new snapshot; the input is left intact."""
    return tables.write_snapshot(changes.drop_column(patients, "senha"), out_path)


def with_fresh_hashes(patients: DataFrame) -> DataFrame:
    """Every row's ``senha`` replaced by a salted hash of its derived secret; not yet stored."""
    rows = add_password_column(patients)
    update = changes.update_rows(rows, {"senha": crypt.hash_secret(derived_secret())})
    return update.table


def rejected_secret_notices(df: DataFrame, key: str, secret) -> DataFrame:
    """The notice for each row whose secret is NULL or empty: SQLSTATE, message and hint."""
    s = F.col(secret) if isinstance(secret, str) else secret
    return df.where(crypt.is_rejected_secret(s)).select(
        key,
        F.lit(crypt.NULL_SECRET_SQLSTATE).alias("sqlstate"),
        F.lit(crypt.NULL_SECRET_MESSAGE).alias("mensagem"),
        F.lit(crypt.NULL_SECRET_HINT).alias("dica"))


def rejected_secrets(attempts: DataFrame) -> DataFrame:
    """Password attempts whose typed secret is NULL or empty, with the null-value notice."""
    return rejected_secret_notices(attempts, "nr_tentativa", "senha_digitada")


REJECTED_SECRETS_SQL = """
SELECT nr_tentativa, '22004' AS sqlstate, 'Senha nula' AS mensagem,
       'Insira uma senha para obter seu retorno criptografado' AS dica
FROM tentativas_senha WHERE senha_digitada IS NULL OR senha_digitada = ''
"""


def backfill_passwords(patients: DataFrame, run_dir: str) -> DataFrame:
    """Set every patient's hash from the derived secret, store the new snapshot, return it.

    Rows whose derived secret is empty get NULL and are reported in ``senha_rejeitada``.
    """
    hashed = spread_for_hashing(patients)
    snapshot = tables.write_snapshot(with_fresh_hashes(hashed).select(*schemas.PACIENTES.fieldNames()),
                                     f"{run_dir}/pacientes")
    tables.write_snapshot(rejected_secret_notices(patients, "id_paciente", derived_secret()),
                          f"{run_dir}/senha_rejeitada")
    return snapshot


def verify_passwords(patients: DataFrame, attempts: DataFrame) -> DataFrame:
    """Check typed secrets against the stored hash of their patient.

    Unknown or NULL ids give no row; ``senhaconfere`` is NULL when either side is NULL.
    """
    stored = patients.select("id_paciente", "senha")
    joined = spread_for_hashing(attempts.join(stored, "id_paciente", "inner"))
    return joined.select("nr_tentativa", "id_paciente",
                         crypt.secret_matches(F.col("senha_digitada"), F.col("senha")).alias("senhaconfere"))


def inconsistent_passwords(patients: DataFrame) -> DataFrame:
    """Patients whose stored hash no longer matches their current derived secret."""
    rows = spread_for_hashing(patients.where(F.col("senha").isNotNull()))
    ok = F.coalesce(crypt.secret_matches(derived_secret(), F.col("senha")), F.lit(False))
    return rows.where(~ok).select("id_paciente", "senha")


def rehearse_backfill(spark: SparkSession, patients: DataFrame, run_dir: str, rows: int = 5) -> DataFrame:
    """Rehearse the backfill on a small scratch copy, verify right and wrong secrets, drop the copy.

    The scratch copy is its own table; the verification is stored before the copy is
    removed, and the original table is never touched.
    """
    scratch_path = f"{run_dir}/temp_pacientes"
    scratch = tables.create_table_as(patients.limit(rows), scratch_path)
    hashed = tables.write_snapshot(with_fresh_hashes(scratch), f"{scratch_path}_senhas")
    checked = hashed.select(
        "id_paciente",
        crypt.secret_matches(derived_secret(), F.col("senha")).alias("senha_certa"),
        crypt.secret_matches(F.lit(WRONG_SECRET), F.col("senha")).alias("senha_errada"))
    result = tables.write_snapshot(checked, f"{run_dir}/ensaio")
    tables.drop_table(spark, f"{scratch_path}_senhas", created_here=True)
    tables.drop_table(spark, scratch_path, created_here=True)
    return result


def insert_patients_with_password(spark: SparkSession, patients: DataFrame, feed: DataFrame, log: audit.AccessLog,
                                  batch_dir: str, actor: str | None = None,
                                  at: dt.datetime | None = None) -> DataFrame:
    """The insert trigger over a feed: hash on insert, store, and log every inserted row.

    INSERT events, one per event number, are taken in (event time, number) order; the
    first event for an id absent from the table is accepted, later ones and known ids
    are refused.  The snapshot (old rows plus inserted rows) and the refused events are
    written under one batch folder, the log grows by one row per inserted row, and the
    inserted rows are returned.
    """
    at = at or audit.batch_timestamp(spark)
    events = (feed.where(normalized_operation() == F.lit("INSERT"))
              .dropDuplicates(["nr_evento"]))
    # Patient ids cut to the feed's ids first, so the lookup never shuffles the whole table.
    wanted = events.where(F.col("id_paciente").isNotNull()).select("id_paciente").distinct()
    present = (patients.select("id_paciente").join(wanted, "id_paciente", "left_semi").distinct()
               .withColumn("_presente", F.lit(True)))
    candidates = events.join(present, "id_paciente", "left")
    first = (candidates.where(F.col("id_paciente").isNotNull() & F.col("_presente").isNull())
             .groupBy("id_paciente")
             .agg(F.min(F.struct("ts_evento", "nr_evento")).alias("_primeiro")))
    flagged = candidates.join(first, "id_paciente", "left").withColumn(
        "_aceito", F.coalesce(F.struct("ts_evento", "nr_evento") == F.col("_primeiro"), F.lit(False)))
    staged = tables.write_snapshot(flagged.drop("_primeiro"), f"{batch_dir}/eventos")

    accepted = staged.where("_aceito").select("id_paciente", *schemas.PATIENT_ATTRIBUTES)
    inserted = tables.write_snapshot(
        spread_for_hashing(accepted).withColumn("senha", crypt.hash_secret(derived_secret())),
        f"{batch_dir}/inseridos")
    refused = staged.where(~F.col("_aceito")).select(
        "nr_evento",
        F.when(F.col("id_paciente").isNull(), F.lit("chave_nula"))
         .otherwise(F.lit("chave_existente")).alias("motivo"))
    tables.write_snapshot(refused, f"{batch_dir}/recusados")
    tables.write_snapshot(patients.select(*schemas.PACIENTES.fieldNames()).unionByName(inserted),
                          f"{batch_dir}/pacientes")
    log.append([("pacientes", "INSERT", inserted.count())], actor, at)
    return inserted
