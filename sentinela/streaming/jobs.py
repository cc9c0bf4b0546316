"""Structured Streaming jobs over the results, patient and attempt feeds.

Sources are Parquet folders (or globs) read with the declared schema; every
query has its own checkpoint, so a stopped query restarts where it left off.
Sinks are exactly-once: the Parquet file sink commits each micro-batch through
its own log, and ``foreachBatch`` sinks write each batch into a folder named by
the batch id, so a replayed batch replaces its own output instead of adding to it.

Where the answer needs state that a streaming aggregate cannot hold (exact
distinct counts, upserts by event time) the per-batch work is written as small
folders and the current answer is resolved on read (merge on read); the state
kept is bounded by distinct keys, never by one group.
"""

from __future__ import annotations

import functools
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions import crypt
from sentinela.functions.rules import (
    LATE_AFTER_HOURS, derived_secret, is_covid_exam, is_iso_day, is_positive_result, lag_hours, normalized_operation,
)
from sentinela.operators import audit
from sentinela.plans import feeds
from sentinela.plans.analyses import classify_results
from sentinela.plans.passwords import verify_passwords
from sentinela.sources import schemas, tables


# Files per micro-batch unless a job says otherwise: a backlog is worked off in bounded batches.
DEFAULT_FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
                ) -> DataFrame:
    """A file stream with the declared schema, at most ``files_per_batch`` new files per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch or DEFAULT_FILES_PER_BATCH)
            .parquet(source))


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a file stream source can read a table stored as one file."""
    return path[:-1] + "[" + path[-1] + "]"


def _run(writer, name: str) -> None:
    """Start a query that processes everything available now, wait for it, surface its error."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name} failed: {error}")


def _batch_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders ``lote=<n>`` under ``root``, in batch order."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        m = re.fullmatch(r"lote=(\d+)", status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(m.group(1)), status.getPath().toString()))
    return [p for _, p in sorted(found)]


def _batch_of(path: str) -> int:
    return int(path.rsplit("lote=", 1)[1])


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/lote={batch_id}")


def _read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    paths = _batch_folders(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


# ---------------------------------------------------------------------------
# Append-only classifications
# ---------------------------------------------------------------------------

def stream_exam_classification(spark: SparkSession, source: str, out_dir: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Classify results as they arrive (COVID exam, positive) into an append-only table."""
    stream = classify_results(read_stream(spark, source, schemas.EXAMES, files_per_batch))
    _run(stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out_dir}/_checkpoint").option("path", f"{out_dir}/tabela"),
         "stream_exam_classification")
    return spark.read.schema(stream.schema).parquet(f"{out_dir}/tabela")


def stream_new_patients(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The insert trigger as a stream: hash and store each new patient event once.

    Event numbers seen before are kept in the stream's state without an expiry, so an event
    is stored however late it arrives and a redelivered copy never is; the state grows by one
    number per event.  Hashes are drawn once: the file sink stores them and the table is
    read back.
    """
    events = (read_stream(spark, source, schemas.PACIENTES_MUDANCAS, files_per_batch)
              .where((normalized_operation() == F.lit("INSERT")) & F.col("id_paciente").isNotNull())
              .dropDuplicates(["nr_evento"]))
    hashed = events.select("nr_evento", "id_paciente", *schemas.PATIENT_ATTRIBUTES,
                           crypt.hash_secret(derived_secret()).alias("senha"))
    _run(hashed.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out_dir}/_checkpoint").option("path", f"{out_dir}/tabela"),
         "stream_new_patients")
    return spark.read.schema(hashed.schema).parquet(f"{out_dir}/tabela")


_VERIFIED = T.StructType([T.StructField("nr_tentativa", T.LongType()), T.StructField("id_paciente", T.StringType()),
                          T.StructField("senhaconfere", T.BooleanType())])


def stream_password_verify(spark: SparkSession, source: str, patients: DataFrame, out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Check password attempts as they arrive against the stored hashes.

    Per micro-batch the patients are first cut to the batch's ids by a semi join (the
    batch side is small), so the patients table is scanned but never shuffled whole,
    then the attempts are checked.  Each batch's rows go to a folder named by its id.
    """
    attempts = read_stream(spark, source, schemas.TENTATIVAS_SENHA, files_per_batch)
    stored = patients.select("id_paciente", "senha")
    root = f"{out_dir}/tabela"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.where(F.col("id_paciente").isNotNull()).select("id_paciente").distinct()
        candidates = stored.join(wanted, "id_paciente", "left_semi")
        _write_batch(verify_passwords(candidates, batch), root, batch_id)

    _run(attempts.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out_dir}/_checkpoint"),
         "stream_password_verify")
    return _read_batches(spark, root, _VERIFIED)


# ---------------------------------------------------------------------------
# Running aggregates
# ---------------------------------------------------------------------------

_DAILY = T.StructType([T.StructField("dia", T.DateType()), T.StructField("no_prazo", T.LongType()),
                       T.StructField("atrasados", T.LongType())])


def stream_daily_exams_with_lateness(spark: SparkSession, source: str, out_dir: str,
                                     files_per_batch: int | None = None,
                                     late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Daily counts by collection day, on-time and late, with late rows diverted to a side table.

    Lateness is a property of the row (arrival more than ``late_after_hours`` after
    midnight UTC of its collection day), so the counts do not depend on arrival order
    or batch sizes.  After each micro-batch the daily table is rewritten as the previous
    one plus the batch's counts (one row per day), and the batch's late rows are
    written to the side table ``atrasados``.
    """
    rows = (read_stream(spark, source, schemas.EXAMES, files_per_batch)
            .where(F.col("dt_coleta").isNotNull())
            .withColumn("_atrasado", lag_hours() > F.lit(float(late_after_hours))))
    result_root = f"{out_dir}/resultado"
    late_path = f"{out_dir}/atrasados"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(F.col("dt_coleta").alias("dia"))
                  .agg(F.count_if(~F.col("_atrasado")).alias("no_prazo"),
                       F.count_if(F.col("_atrasado")).alias("atrasados")))
        _write_batch(batch.where("_atrasado").drop("_atrasado"), late_path, batch_id)
        previous = _latest_before(spark, result_root, _DAILY, batch_id)
        _write_batch(_add_counts(previous, counts, "dia", ["no_prazo", "atrasados"]), result_root, batch_id)

    _run(rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out_dir}/_checkpoint"),
         "stream_daily_exams_with_lateness")
    return _latest_before(spark, result_root, _DAILY, 1 << 62)


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The side table of late rows written by ``stream_daily_exams_with_lateness``."""
    return _read_batches(spark, f"{out_dir}/atrasados", schemas.EXAMES)


_MONTH_RESULT = T.StructType([T.StructField("mes", T.StringType()), T.StructField("quantidade", T.LongType()),
                              T.StructField("casos_positivos", T.LongType())])
_PAIRS = T.StructType([T.StructField("id_paciente", T.StringType()), T.StructField("mes", T.StringType())])
NO_DATE = "sem_data"


def _month_key(d: str = "dt_coleta"):
    """A non-NULL month key ``yyyy-MM`` (``sem_data`` for a NULL date), usable as a partition value."""
    return F.coalesce(F.date_format(F.col(d), "yyyy-MM"), F.lit(NO_DATE))


def _latest_before(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The result folder written by the latest batch before ``batch_id`` (empty if none)."""
    paths = [p for p in _batch_folders(spark, root) if _batch_of(p) < batch_id]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths[-1])


def _add_counts(previous: DataFrame, delta: DataFrame, key: str, counts: list[str]) -> DataFrame:
    """Per key, previous counts plus the batch's counts (keys from either side)."""
    joined = previous.alias("a").join(delta.alias("d"), key, "full_outer")
    return joined.select(key, *[(F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0)))
                                .cast("long").alias(c) for c in counts])


def _seen_pairs(spark: SparkSession, out_dir: str, before_batch: int) -> DataFrame | None:
    """Pairs stored by the batches before ``before_batch``: the latest compaction plus later batches."""
    compacted = [p for p in _batch_folders(spark, f"{out_dir}/pares_compactados") if _batch_of(p) < before_batch]
    after = _batch_of(compacted[-1]) if compacted else -1
    paths = compacted[-1:] + [p for p in _batch_folders(spark, f"{out_dir}/pares")
                              if after < _batch_of(p) < before_batch]
    if not paths:
        return None
    # Each folder is its own partitioned root; there are at most ``compact_every`` + 1 of them.
    return functools.reduce(DataFrame.unionByName, [spark.read.schema(_PAIRS).parquet(p) for p in paths])


def stream_positives_by_month(spark: SparkSession, source: str, out_dir: str,
                              files_per_batch: int | None = None, compact_every: int | None = 20) -> DataFrame:
    """Running COVID volume and distinct positive patients per month, late rows included.

    The result table is rewritten after every micro-batch as the previous result plus
    the batch's additions: its COVID rows per month, and its (month, patient) pairs of
    positive rows not seen in an earlier batch.  Seen pairs are stored partitioned by
    month, one folder per batch, so the check of a batch's pairs reads only the months
    it touches.  Every ``compact_every`` batches the pairs so far are rewritten into one
    month-partitioned folder (small files packed together on read, no shuffle), so a
    check lists and opens the latest compaction and the batches after it only.
    The result has one row per month; the stored pairs grow with distinct patient-months.
    A micro-batch holds at most ``files_per_batch`` files (default ``DEFAULT_FILES_PER_BATCH``).
    """
    rows = read_stream(spark, source, schemas.EXAMES, files_per_batch).where(is_covid_exam())
    pairs_root, result_root = f"{out_dir}/pares", f"{out_dir}/resultado"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        volume = batch.groupBy(_month_key().alias("mes")).agg(F.count(F.lit(1)).alias("quantidade"))
        pairs = (batch.where(is_positive_result() & F.col("id_paciente").isNotNull())
                 .select(_month_key().alias("mes"), "id_paciente").distinct())
        seen = _seen_pairs(spark, out_dir, batch_id)
        if seen is not None:
            # The batch's months (bounded by the calendar) become a partition filter on the seen pairs.
            months = [r["mes"] for r in pairs.select("mes").distinct().collect()]
            pairs = pairs.join(seen.where(F.col("mes").isin(months)), ["mes", "id_paciente"], "left_anti")
        pairs = tables.write_snapshot_over(pairs, f"{pairs_root}/lote={batch_id}", ("mes",))
        new_cases = pairs.groupBy("mes").agg(F.count(F.lit(1)).alias("casos_positivos"))
        delta = volume.join(new_cases, "mes", "full_outer")
        previous = _latest_before(spark, result_root, _MONTH_RESULT, batch_id)
        _write_batch(_add_counts(previous, delta, "mes", ["quantidade", "casos_positivos"]), result_root, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            tables.write_snapshot_over(_seen_pairs(spark, out_dir, batch_id + 1),
                                       f"{out_dir}/pares_compactados/lote={batch_id}", ("mes",))

    _run(rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out_dir}/_checkpoint"),
         "stream_positives_by_month")
    result = _latest_before(spark, result_root, _MONTH_RESULT, 1 << 62)
    return result.select(F.when(F.col("mes") != F.lit(NO_DATE), F.to_date(F.concat("mes", F.lit("-01"))))
                         .alias("periodo"), "quantidade", "casos_positivos")


# ---------------------------------------------------------------------------
# Upserts from the lab-result feed
# ---------------------------------------------------------------------------

def _valid_exam_events(events: DataFrame) -> DataFrame:
    op = normalized_operation()
    valid = (op.isin(*feeds.OPERATIONS) & F.col("id_exame").isNotNull()
             & ((op == F.lit(feeds.DELETE)) | is_iso_day("dt_coleta")))
    return events.where(valid).withColumn("op", op)


def _exam_versions(events: DataFrame) -> DataFrame:
    """Valid events as row versions: the exam row, a deletion mark and the deciding order."""
    row = feeds.exam_row_from_event()
    return events.select(*[row[c].alias(c) for c in schemas.EXAMES.fieldNames()],
                         (F.col("op") == F.lit(feeds.DELETE)).alias("_apagado"),
                         F.struct("ts_evento", "nr_evento").alias("_ordem"))


def _versions_schema() -> T.StructType:
    return T.StructType(list(schemas.EXAMES.fields) + [
        T.StructField("_apagado", T.BooleanType()),
        T.StructField("_ordem", T.StructType([T.StructField("ts_evento", T.TimestampType()),
                                              T.StructField("nr_evento", T.LongType())]))])


def _resolve_versions(base: DataFrame, versions: DataFrame, order: str) -> DataFrame:
    """Base rows of untouched exams plus, per touched exam, its latest version unless deleted.

    Only the versions are aggregated; the base table is cut by an anti join against the
    touched ids (small, so Spark can broadcast it once measured) and never shuffled whole.
    """
    cols = schemas.EXAMES.fieldNames()
    latest = (versions.groupBy("id_exame")
              .agg(F.max_by(F.struct(*[c for c in cols if c != "id_exame"], "_apagado"), F.col(order)).alias("_v")))
    untouched = base.join(latest.select("id_exame"), "id_exame", "left_anti").select(*cols)
    kept = latest.where(~F.col("_v._apagado")).select(
        "id_exame", *[F.col(f"_v.{c}").alias(c) for c in cols if c != "id_exame"])
    return untouched.unionByName(kept)


def _latest_versions(versions: DataFrame) -> DataFrame:
    """One row per exam: its version with the latest event order, deletion marks kept."""
    cols = [c for c in versions.columns if c != "id_exame"]
    return (versions.groupBy("id_exame").agg(F.max_by(F.struct(*cols), F.col("_ordem")).alias("_v"))
            .select("id_exame", *[F.col(f"_v.{c}").alias(c) for c in cols]))


def _upsert_versions(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """The compacted versions (if any) plus the per-batch versions written after them."""
    compacted = [p for p in _batch_folders(spark, f"{out_dir}/estado") if upto is None or _batch_of(p) <= upto]
    after = _batch_of(compacted[-1]) if compacted else -1
    paths = [p for p in _batch_folders(spark, f"{out_dir}/versoes")
             if _batch_of(p) > after and (upto is None or _batch_of(p) <= upto)]
    paths = compacted[-1:] + paths
    if not paths:
        return spark.createDataFrame([], _versions_schema())
    return spark.read.schema(_versions_schema()).parquet(*paths)


def current_exams(spark: SparkSession, base: DataFrame, out_dir: str) -> DataFrame:
    """The results table resolved on read: per exam the version with the latest event order wins."""
    return _resolve_versions(base, _upsert_versions(spark, out_dir), "_ordem")


def stream_exam_upsert(spark: SparkSession, base: DataFrame, source: str, out_dir: str,
                       files_per_batch: int | None = None, compact_every: int | None = 20) -> DataFrame:
    """Keep the results table current from the feed; per exam the latest event by event time wins.

    Each micro-batch stores, per exam it touches, its latest valid event as a row
    version (deletions as marks).  The current table is the base plus the versions,
    resolved by event order, so late events never override newer ones and the answer
    does not depend on arrival order.  Only the touched keys are written per batch, and
    the base table is never rewritten.  Every ``compact_every`` batches the versions so
    far are folded into one row per touched exam (event order and deletion marks kept),
    so a read touches the compacted versions and the batches after them only.
    """
    events = _valid_exam_events(read_stream(spark, source, schemas.EXAMES_MUDANCAS, files_per_batch))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_latest_versions(_exam_versions(batch)), f"{out_dir}/versoes", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            _write_batch(_latest_versions(_upsert_versions(spark, out_dir, upto=batch_id)), f"{out_dir}/estado",
                         batch_id)

    _run(events.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out_dir}/_checkpoint"),
         "stream_exam_upsert")
    return current_exams(spark, base, out_dir)


_LAST_ID = T.StructType([T.StructField("id", T.LongType())])


def _trigger_versions_schema() -> T.StructType:
    return T.StructType(list(schemas.EXAMES.fields) + [
        T.StructField("_apagado", T.BooleanType()), T.StructField("_lote", T.LongType())])


def _trigger_versions(spark: SparkSession, out_dir: str, before_batch: int) -> DataFrame:
    """Versions left by the batches before ``before_batch``: the latest compaction plus later batches."""
    compacted = [p for p in _batch_folders(spark, f"{out_dir}/estado") if _batch_of(p) < before_batch]
    after = _batch_of(compacted[-1]) if compacted else -1
    paths = compacted[-1:] + [p for p in _batch_folders(spark, f"{out_dir}/versoes")
                              if after < _batch_of(p) < before_batch]
    if not paths:
        return spark.createDataFrame([], _trigger_versions_schema())
    return spark.read.schema(_trigger_versions_schema()).parquet(*paths)


def _latest_by_batch(versions: DataFrame) -> DataFrame:
    cols = [c for c in versions.columns if c != "id_exame"]
    return (versions.groupBy("id_exame").agg(F.max_by(F.struct(*cols), F.col("_lote")).alias("_v"))
            .select("id_exame", *[F.col(f"_v.{c}").alias(c) for c in cols]))


def _current_trigger_table(spark: SparkSession, base: DataFrame, out_dir: str, before_batch: int) -> DataFrame:
    """The table as left by the batches before ``before_batch``: a later batch's version wins."""
    return _resolve_versions(base, _trigger_versions(spark, out_dir, before_batch), "_lote")


def stream_audited_exam_changes(spark: SparkSession, base: DataFrame, log: DataFrame, source: str,
                                out_dir: str, files_per_batch: int | None = None,
                                actor: str | None = None,
                                compact_every: int | None = 20) -> DataFrame:
    """Apply lab-result changes as they arrive, with trigger semantics, and log each accepted change.

    Like a trigger, a micro-batch sees the table as left by the batches before it and
    applies its own events one at a time in event order; redelivered copies are dropped
    across batches as in ``stream_new_patients``.  Per batch, the verdicts are
    found against the current table, the touched exams are stored as row versions
    (resolved by batch number) and one log row per accepted event is stored with ids
    above all earlier ones.  Every ``compact_every`` batches the versions are folded into
    one row per touched exam.  Returns the access-log rows written.
    """
    events = (read_stream(spark, source, schemas.EXAMES_MUDANCAS, files_per_batch)
              .dropDuplicates(["nr_evento"]))
    versions_root, log_root = f"{out_dir}/versoes", f"{out_dir}/logacesso"
    last_id_root = f"{out_dir}/ultimo_id"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table = _current_trigger_table(spark, base, out_dir, batch_id)
        verdicts = tables.write_snapshot(feeds.exam_event_verdicts(table, batch),
                                         f"{out_dir}/eventos/lote={batch_id}_{uuid.uuid4().hex}")
        changed = feeds.exams_after_changes(table.limit(0), verdicts)
        deleted = feeds.deleted_exam_ids(verdicts).join(changed.select("id_exame"), "id_exame", "left_anti")
        versions = (changed.withColumn("_apagado", F.lit(False))
                    .unionByName(deleted.select("id_exame", *[F.lit(None).cast(f.dataType).alias(f.name)
                                                              for f in schemas.EXAMES.fields
                                                              if f.name != "id_exame"],
                                                F.lit(True).alias("_apagado")))
                    .withColumn("_lote", F.lit(batch_id).cast("long")))
        # The last log id so far is kept as a one-row marker per batch, so no batch rescans the log.
        marker = _latest_before(spark, last_id_root, _LAST_ID, batch_id).first()
        last = marker["id"] if marker is not None else audit.last_log_id(log)
        rows = audit.audit_rows(verdicts.where("aceito"), "exames", F.col("op"), actor,
                                audit.batch_timestamp(spark), last)
        written = tables.write_snapshot_over(rows, f"{log_root}/lote={batch_id}")
        new_last = max(last, audit.last_log_id(written))
        _write_batch(spark.createDataFrame([(new_last,)], _LAST_ID), last_id_root, batch_id)
        _write_batch(versions, versions_root, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            _write_batch(_latest_by_batch(_trigger_versions(spark, out_dir, batch_id + 1)), f"{out_dir}/estado",
                         batch_id)

    _run(events.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out_dir}/_checkpoint"),
         "stream_audited_exam_changes")
    return _read_batches(spark, log_root, schemas.LOGACESSO)


def audited_exams(spark: SparkSession, base: DataFrame, out_dir: str) -> DataFrame:
    """The results table kept by ``stream_audited_exam_changes``, as of its last batch."""
    return _current_trigger_table(spark, base, out_dir, 1 << 62)
