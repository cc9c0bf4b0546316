"""Streaming jobs against their batch answers, including a stop and restart from the checkpoint."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sentinela.functions import crypt
from sentinela.functions.rules import derived_secret, is_iso_day, lag_hours, normalized_operation
from sentinela.plans import analyses, feeds
from sentinela.plans.passwords import verify_passwords
from sentinela.sources import tables
from sentinela.streaming import jobs as ST

from .conftest import assert_same, tables_dir


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files in arrival order; returns the file paths."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"parte-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(src: str, tmp_path, parts: int = 3, first: int | None = None):
    """Split a table into ``parts`` files; put the first ``first`` in a landing folder."""
    staging = str(tmp_path / "partes")
    landing = tmp_path / "chegada"
    landing.mkdir()
    paths = _split(src, staging, parts)
    for p in paths[: first if first is not None else parts]:
        os.link(p, landing / os.path.basename(p))
    return paths, landing


def _land(paths, landing):
    for p in paths:
        target = landing / os.path.basename(p)
        if not target.exists():
            os.link(p, target)


@pytest.fixture
def where(data_root):
    return tables_dir(data_root, "sf0.01")


def test_classification_restart_adds_no_duplicates(spark, where, tmp_path):
    paths, landing = _stage(f"{where}/exames.parquet", tmp_path, parts=3, first=2)
    out = str(tmp_path / "saida")
    first = ST.stream_exam_classification(spark, str(landing), out, files_per_batch=1)
    assert first.count() < pq.ParquetFile(f"{where}/exames.parquet").metadata.num_rows
    _land(paths, landing)
    final = ST.stream_exam_classification(spark, str(landing), out, files_per_batch=1)
    again = ST.stream_exam_classification(spark, str(landing), out, files_per_batch=1)
    want = analyses.classify_results(tables.read_table(spark, where, "exames")).collect()
    assert_same(final, [tuple(r) for r in want])
    assert again.count() == len(want)


def test_positives_by_month_equals_batch_whatever_the_batches(spark, where, tmp_path):
    paths, landing = _stage(f"{where}/exames.parquet", tmp_path, parts=4, first=1)
    out = str(tmp_path / "saida")
    ST.stream_positives_by_month(spark, str(landing), out, files_per_batch=1)
    _land(paths, landing)
    got = ST.stream_positives_by_month(spark, str(landing), out, files_per_batch=2)
    want = analyses.exam_trend(tables.read_table(spark, where, "exames"), "month").collect()
    assert_same(got, [tuple(r) for r in want])


def test_positives_by_month_with_pair_compaction_equals_batch(spark, where, tmp_path):
    paths, landing = _stage(f"{where}/exames.parquet", tmp_path, parts=5, first=3)
    out = str(tmp_path / "saida")
    ST.stream_positives_by_month(spark, str(landing), out, files_per_batch=1, compact_every=2)
    _land(paths, landing)
    got = ST.stream_positives_by_month(spark, str(landing), out, files_per_batch=1, compact_every=2)
    want = analyses.exam_trend(tables.read_table(spark, where, "exames"), "month").collect()
    assert_same(got, [tuple(r) for r in want])
    assert sorted(os.listdir(f"{out}/pares_compactados")) == ["lote=1", "lote=3"]


def test_daily_lateness_equals_batch_and_diverts_late_rows(spark, where, tmp_path):
    paths, landing = _stage(f"{where}/exames.parquet", tmp_path, parts=3)
    out = str(tmp_path / "saida")
    got = ST.stream_daily_exams_with_lateness(spark, str(landing), out, files_per_batch=1)
    exams = tables.read_table(spark, where, "exames").where(F.col("dt_coleta").isNotNull())
    late = lag_hours() > 192
    want = exams.groupBy(F.col("dt_coleta").alias("dia")).agg(
        F.count_if(~late).alias("no_prazo"), F.count_if(late).alias("atrasados")).collect()
    assert_same(got, [tuple(r) for r in want])
    assert ST.late_rows(spark, out).count() == exams.where(late).count()


def test_new_patients_once_per_event_and_hashes_verify(spark, where, tmp_path):
    paths, landing = _stage(f"{where}/pacientes_mudancas.parquet", tmp_path, parts=2, first=1)
    out = str(tmp_path / "saida")
    ST.stream_new_patients(spark, str(landing), out, files_per_batch=1)
    _land(paths, landing)
    got = ST.stream_new_patients(spark, str(landing), out, files_per_batch=1)
    feed = tables.read_table(spark, where, "pacientes_mudancas")
    want = (feed.where((normalized_operation() == "INSERT") & F.col("id_paciente").isNotNull())
            .select("nr_evento").distinct().count())
    rows = got.collect()
    assert len(rows) == want == len({r["nr_evento"] for r in rows})
    assert got.where(~crypt.secret_matches(derived_secret(), F.col("senha"))).count() == 0
    first = {r["nr_evento"]: r["senha"] for r in rows}
    assert {r["nr_evento"]: r["senha"] for r in got.collect()} == first


def test_password_verify_stream_equals_batch(spark, where, tmp_path):
    paths, landing = _stage(f"{where}/tentativas_senha.parquet", tmp_path, parts=2)
    patients = tables.read_table(spark, where, "pacientes")
    got = ST.stream_password_verify(spark, str(landing), patients, str(tmp_path / "saida"), files_per_batch=1)
    want = verify_passwords(patients, tables.read_table(spark, where, "tentativas_senha")).collect()
    assert_same(got, [tuple(r) for r in want])


@pytest.mark.parametrize("compact_every", [None, 2])
def test_upsert_latest_valid_event_wins(spark, where, tmp_path, compact_every):
    paths, landing = _stage(f"{where}/exames_mudancas.parquet", tmp_path, parts=5)
    base = tables.read_table(spark, where, "exames")
    got = ST.stream_exam_upsert(spark, base, str(landing), str(tmp_path / "saida"), files_per_batch=1,
                                compact_every=compact_every)
    # Brute force: the valid event with the largest (ts_evento, nr_evento) per exam decides.
    feed = pq.read_table(f"{where}/exames_mudancas.parquet").to_pylist()
    valid_events = (tables.read_table(spark, where, "exames_mudancas")
                    .where(normalized_operation().isin("INSERT", "UPDATE", "DELETE") & F.col("id_exame").isNotNull()
                           & ((normalized_operation() == "DELETE") | is_iso_day("dt_coleta"))))
    valid = {r["nr_evento"] for r in valid_events.select("nr_evento").collect()}
    latest = {}
    for e in feed:
        if e["nr_evento"] in valid:
            k = e["id_exame"]
            if k not in latest or (e["ts_evento"], e["nr_evento"]) > (latest[k]["ts_evento"], latest[k]["nr_evento"]):
                latest[k] = e
    ids = {r["id_exame"] for r in pq.read_table(f"{where}/exames.parquet", columns=["id_exame"]).to_pylist()}
    for k, e in latest.items():
        if e["operacao"].strip(" ").upper() == "DELETE":
            ids.discard(k)
        else:
            ids.add(k)
    rows = got.collect()
    assert {r["id_exame"] for r in rows} == ids and len(rows) == len(ids)
    by_id = {r["id_exame"]: r for r in rows}
    for k, e in latest.items():
        if e["operacao"].strip(" ").upper() != "DELETE":
            got_row = by_id[k]
            assert (got_row["id_paciente"], got_row["de_resultado"], str(got_row["dt_coleta"])) == (
                e["id_paciente"], e["de_resultado"], e["dt_coleta"])


def test_audited_stream_compaction_keeps_the_table(spark, where, tmp_path):
    paths, landing = _stage(f"{where}/exames_mudancas.parquet", tmp_path, parts=4)
    base = tables.read_table(spark, where, "exames")
    log = tables.read_table(spark, where, "logacesso")
    plain, folded = str(tmp_path / "simples"), str(tmp_path / "compactado")
    a = ST.stream_audited_exam_changes(spark, base, log, str(landing), plain, files_per_batch=1, compact_every=None)
    b = ST.stream_audited_exam_changes(spark, base, log, str(landing), folded, files_per_batch=1, compact_every=2)
    assert sorted(r["operacao"] for r in a.collect()) == sorted(r["operacao"] for r in b.collect())
    ids = [r["id"] for r in b.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > log.agg(F.max("id")).first()[0]
    ta, tb = ST.audited_exams(spark, base, plain), ST.audited_exams(spark, base, folded)
    assert ta.count() == tb.count() and ta.exceptAll(tb).count() == 0


def test_audited_stream_logs_one_row_per_accepted_change(spark, where, tmp_path):
    paths, landing = _stage(f"{where}/exames_mudancas.parquet", tmp_path, parts=1)
    base = tables.read_table(spark, where, "exames")
    log = tables.read_table(spark, where, "logacesso")
    rows = ST.stream_audited_exam_changes(spark, base, log, str(landing), str(tmp_path / "saida"),
                                          actor="fluxo").collect()
    verdicts = feeds.exam_event_verdicts(base, tables.read_table(spark, where, "exames_mudancas"))
    want = sorted(r["op"] for r in verdicts.where("aceito").collect())
    assert sorted(r["operacao"] for r in rows) == want
    last = log.agg(F.max("id")).first()[0]
    assert len({r["id"] for r in rows}) == len(rows) and min(r["id"] for r in rows) > last
    assert {r["autor"] for r in rows} == {"fluxo"}
