"""Change feeds against a brute-force replay that applies events one at a time."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from sentinela.functions import crypt
from sentinela.operators.audit import AccessLog
from sentinela.plans import feeds
from sentinela.sources import schemas, tables

from .conftest import tables_dir

OPS = ("INSERT", "UPDATE", "DELETE")


def _rows(where, name):
    return pq.read_table(f"{where}/{name}.parquet").to_pylist()


def _events(where, name):
    seen, out = set(), []
    for r in _rows(where, name):
        if r["nr_evento"] not in seen:
            seen.add(r["nr_evento"])
            out.append(r)
    out.sort(key=lambda r: (r["ts_evento"], r["nr_evento"]))
    return out


def _iso_day(s):
    if s is None or len(s) != 10 or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def replay_exams(where):
    table = {r["id_exame"]: r for r in _rows(where, "exames")}
    strains = _rows(where, "cepacovid")
    refused, accepted_ops, deleted = {}, [], set()
    for e in _events(where, "exames_mudancas"):
        op, k = e["operacao"].strip(" ").upper(), e["id_exame"]
        if op not in OPS:
            refused[e["nr_evento"]] = "operacao_invalida"
        elif k is None:
            refused[e["nr_evento"]] = "chave_nula"
        elif op in ("INSERT", "UPDATE") and not _iso_day(e["dt_coleta"]):
            refused[e["nr_evento"]] = "data_invalida"
        elif op == "INSERT" and k in table:
            refused[e["nr_evento"]] = "chave_existente"
        elif op != "INSERT" and k not in table:
            refused[e["nr_evento"]] = "chave_inexistente"
        else:
            accepted_ops.append(op)
            if op == "DELETE":
                del table[k]
                deleted.add(k)
            else:
                row = {c: e[c] for c in schemas.EXAMES.fieldNames() if c in e}
                row["dt_coleta"] = dt.date.fromisoformat(e["dt_coleta"])
                row["ts_recebido"] = e["ts_chegada"]
                table[k] = row
    kept_strains = [s for s in strains if s["id_exame"] not in deleted]
    return table, refused, accepted_ops, kept_strains


def replay_patients(where, follow=None):
    """State after the feed; ``follow`` maps ids to [current id, changes] and is kept up to date."""
    table = {r["id_paciente"]: dict(r) for r in _rows(where, "pacientes")}
    vacc = [dict(v) for v in _rows(where, "vacinacaocovid")]
    refused, accepted_ops = {}, []
    for e in _events(where, "pacientes_mudancas"):
        op, k, n = e["operacao"].strip(" ").upper(), e["id_paciente"], e["id_paciente_novo"]
        if op not in OPS:
            refused[e["nr_evento"]] = "operacao_invalida"
        elif k is None:
            refused[e["nr_evento"]] = "chave_nula"
        elif (op == "INSERT" and k in table) or (op == "UPDATE" and n is not None and n in table):
            refused[e["nr_evento"]] = "chave_existente"
        elif op != "INSERT" and k not in table:
            refused[e["nr_evento"]] = "chave_inexistente"
        else:
            accepted_ops.append(op)
            attrs = {c: e[c] for c in schemas.PATIENT_ATTRIBUTES}
            if op == "INSERT":
                table[k] = {"id_paciente": k, **attrs, "senha": ("hash-of", k, e["ic_sexo"], e["aa_nascimento"])}
            elif op == "DELETE":
                del table[k]
                vacc = [v for v in vacc if v["id_paciente"] != k]
            else:
                row = {**table[k], **attrs}
                if n is not None:
                    del table[k]
                    row["id_paciente"] = n
                    table[n] = row
                    for v in vacc:
                        if v["id_paciente"] == k:
                            v["id_paciente"] = n
                    for now in (follow or {}).values():
                        if now[0] == k:
                            now[:] = [n, now[1] + 1]
                else:
                    table[k] = row
    return table, refused, accepted_ops, vacc


def _multiset(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exam_feed_matches_replay(spark, data_root, scale, tmp_path):
    where = tables_dir(data_root, scale)
    t = lambda n: tables.read_table(spark, where, n)
    at = dt.datetime(2021, 10, 1, 12, 0, 0)
    out = feeds.apply_exam_changes(spark, t("exames"), t("exames_mudancas"), t("cepacovid"),
                                   AccessLog.start(t("logacesso"), str(tmp_path / "log")),
                                   str(tmp_path / "lote"), actor="carga", at=at)
    table, refused, ops, strains = replay_exams(where)

    cols = schemas.EXAMES.fieldNames()
    got = {r["id_exame"]: r.asDict() for r in out.table.collect()}
    assert set(got) == set(table)
    for k, row in table.items():
        assert tuple(_utc(got[k][c]) for c in cols) == tuple(_utc(row[c]) for c in cols), k

    assert {r["nr_evento"]: r["motivo"] for r in out.refused.collect()} == refused
    log = out.log.collect()
    assert sorted(r["operacao"] for r in log) == sorted(ops)
    last = max(r["id"] for r in _rows(where, "logacesso"))
    assert len({r["id"] for r in log}) == len(log) and all(r["id"] > last for r in log)
    assert all(r["autor"] == "carga" and r["carimbo_de_tempo"] == at and r["tabela"] == "exames" for r in log)
    assert _multiset([r.asDict() for r in out.child.collect()], ["id_exame", "cepa"]) == \
        _multiset(strains, ["id_exame", "cepa"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_patient_feed_matches_replay(spark, data_root, scale, tmp_path):
    where = tables_dir(data_root, scale)
    t = lambda n: tables.read_table(spark, where, n)
    out = feeds.apply_patient_changes(spark, t("pacientes"), t("pacientes_mudancas"), t("vacinacaocovid"),
                                      AccessLog.start(t("logacesso"), str(tmp_path / "log")), str(tmp_path / "lote"), actor="carga")
    table, refused, ops, vacc = replay_patients(where)

    got = {r["id_paciente"]: r.asDict() for r in out.table.collect()}
    assert set(got) == set(table)
    for k, row in table.items():
        for c in schemas.PATIENT_ATTRIBUTES:
            assert got[k][c] == row[c], (k, c)
        if isinstance(row["senha"], tuple):
            assert got[k]["senha"] is not None and got[k]["senha"].startswith("$1$")
        else:
            assert got[k]["senha"] == row["senha"], k

    assert {r["nr_evento"]: r["motivo"] for r in out.refused.collect()} == refused
    log = out.log.collect()
    assert sorted(r["operacao"] for r in log) == sorted(ops)
    assert all(r["tabela"] == "pacientes" for r in log)
    assert _multiset([r.asDict() for r in out.child.collect()], ["id_paciente", "vacina", "dose"]) == \
        _multiset(vacc, ["id_paciente", "vacina", "dose"])


def test_inserted_hash_verifies_against_insert_secret(spark, data_root, tmp_path):
    where = tables_dir(data_root, "sf0.01")
    t = lambda n: tables.read_table(spark, where, n)
    out = feeds.apply_patient_changes(spark, t("pacientes"), t("pacientes_mudancas"), t("vacinacaocovid"),
                                      AccessLog.start(t("logacesso"), str(tmp_path / "log")), str(tmp_path / "lote"))
    table, _, _, _ = replay_patients(where)
    secrets = [(k, "".join(str(x) for x in row["senha"][1:] if x is not None))
               for k, row in table.items() if isinstance(row["senha"], tuple)]
    assert secrets
    want = spark.createDataFrame(secrets, "id_paciente string, segredo string")
    checked = out.table.join(want, "id_paciente").select(crypt.secret_matches("segredo", "senha").alias("ok"))
    assert all(r["ok"] for r in checked.collect())


# Made-up feed rows for the test: a re-key chain, a refused re-key onto a taken key,
# a delete after a re-key, and a same-second tie broken by the event number.
def test_rekey_chains_and_cascade(spark, tmp_path):
    ts = lambda s: dt.datetime(2021, 7, 1, 0, 0, s, tzinfo=dt.timezone.utc)
    patients = spark.createDataFrame([
        ("a", "F", 1980, None, None, None, None, 1, "$1$saltsalt$aaaa"),
        ("b", "M", 1970, None, None, None, None, 1, "$1$saltsalt$bbbb"),
        ("x", "M", 1990, None, None, None, None, 1, None),
    ], schemas.PACIENTES)
    rows = [
        (1, ts(1), ts(1), "UPDATE", "a", "c", "F", 1981, None, None, None, None, 2, None),
        (2, ts(2), ts(2), "update", "c", "d", "F", 1982, None, None, None, None, 3, None),
        (3, ts(3), ts(3), "UPDATE", "d", "b", "F", 1983, None, None, None, None, 4, None),
        (4, ts(4), ts(4), "DELETE", "b", None, None, None, None, None, None, None, None, None),
        (6, ts(5), ts(5), "INSERT", "b", None, "M", 2000, None, None, None, None, 5, "texto"),
        (5, ts(5), ts(5), "UPDATE", "x", "b", "M", 1991, None, None, None, None, 6, None),
        (7, ts(6), ts(6), "UPSERT", "x", None, None, None, None, None, None, None, None, None),
        (7, ts(6), ts(6), "UPSERT", "x", None, None, None, None, None, None, None, None, None),
    ]
    feed = spark.createDataFrame(rows, schemas.PACIENTES_MUDANCAS)
    vacc = spark.createDataFrame([("a", "v1", "1"), ("a", "v1", "1"), ("b", "v2", "1"), ("x", "v3", "2"),
                                  (None, "v4", "1")], schemas.VACINACAOCOVID)
    log = spark.createDataFrame([(10, "u", dt.datetime(2021, 1, 1), "INSERT", "pacientes")], schemas.LOGACESSO)
    out = feeds.apply_patient_changes(spark, patients, feed, vacc, AccessLog.start(log, str(tmp_path / "log")), str(tmp_path / "lote"), actor="t")
    got = {r["id_paciente"]: r for r in out.table.collect()}
    # a -> c -> d, then d -> b refused (b exists), b deleted, x -> b at second 5 before b's INSERT (nr 6).
    assert set(got) == {"d", "b"}
    assert got["d"]["senha"] == "$1$saltsalt$aaaa" and got["d"]["aa_nascimento"] == 1982
    assert got["b"]["senha"] is None and got["b"]["aa_nascimento"] == 1991
    assert {r["nr_evento"]: r["motivo"] for r in out.refused.collect()} == {
        3: "chave_existente", 6: "chave_existente", 7: "operacao_invalida"}
    assert sorted(tuple(r) for r in out.child.collect() if r[0] is not None) == [
        ("b", "v3", "2"), ("d", "v1", "1"), ("d", "v1", "1")]
    assert len([r for r in out.child.collect() if r[0] is None]) == 1
    assert sorted(r["operacao"] for r in out.log.collect()) == ["DELETE", "UPDATE", "UPDATE", "UPDATE"]
    assert all(r["id"] > 10 for r in out.log.collect())
