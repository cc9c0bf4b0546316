"""The growing access log, and the changes over several tables that write to it."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentinela import jobs
from sentinela.operators.audit import AccessLog
from sentinela.plans import feeds, mutations
from sentinela.sources import schemas, tables

from .conftest import assert_same, duck, tables_dir
from .test_feeds import _rows, replay_exams, replay_patients

AT = dt.datetime(2021, 10, 1, 12, 0, 0)


def test_batches_of_two_tables_end_up_in_one_log(spark, data_root, tmp_path):
    where = tables_dir(data_root, "sf0.01")
    t = lambda n: tables.read_table(spark, where, n)
    log = AccessLog.start(t("logacesso"), str(tmp_path / "log"))
    exams = feeds.apply_exam_changes(spark, t("exames"), t("exames_mudancas"), t("cepacovid"), log, str(tmp_path / "a")).log
    patients = feeds.apply_patient_changes(spark, t("pacientes"), t("pacientes_mudancas"), t("vacinacaocovid"), log, str(tmp_path / "b")).log
    assert log.read().exceptAll(exams).exceptAll(patients).exceptAll(t("logacesso")).isEmpty()
    assert log.read().count() == exams.count() + patients.count() + t("logacesso").count()
    ends = [df.agg(F.min("id"), F.max("id")).first() for df in (t("logacesso"), exams, patients)]
    assert ends[0][1] < ends[1][0] <= ends[1][1] < ends[2][0]
    assert log.read().select("id").distinct().count() == log.read().count()


def test_a_batch_that_failed_halfway_is_replaced(spark, tmp_path):
    log = AccessLog.start(spark.createDataFrame([], schemas.LOGACESSO), str(tmp_path / "log"))
    (tmp_path / "log" / "000000001").mkdir()
    (tmp_path / "log" / "000000001" / "part-0.parquet").write_bytes(b"half a file, made up for the test")
    log.append([("exames", "INSERT", 2), ("exames", "DELETE", 0)], "a", AT)
    log.append([("pacientes", "UPDATE", 1)], "b", AT)
    assert [tuple(r) for r in log.read().orderBy("id").collect()] == [
        (1, "a", AT, "INSERT", "exames"), (2, "a", AT, "INSERT", "exames"), (3, "b", AT, "UPDATE", "pacientes")]


def test_only_exact_repeats_of_outcomes_go(spark, tmp_path):
    row = ("p", "1", dt.date(2021, 1, 1), "Internado", None, "c", None, "Alta", 1)
    outcomes = spark.createDataFrame([row, row, row, (*row[:7], "alta", 1), (None, *row[1:]), (None, *row[1:])], schemas.DESFECHOS)
    log = AccessLog.start(spark.createDataFrame([(7, "x", AT, "INSERT", "exames")], schemas.LOGACESSO), str(tmp_path / "log"))
    deleted = mutations.remove_repeated_outcomes(outcomes, log, str(tmp_path / "b"), "ana", AT)
    assert [tuple(r) for r in deleted.orderBy("id").collect()] == [(i, "ana", AT, "DELETE", "desfechos") for i in (8, 9, 10)]
    assert spark.read.parquet(str(tmp_path / "b" / "desfechos")).count() == 3 and log.read().count() == 4


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erased_patients_are_gone_from_every_table(spark, data_root, scale, tmp_path):
    where = tables_dir(data_root, scale)
    names = ("pacientes_mudancas", "pacientes", "exames", "desfechos", "vacinacaocovid", "cepacovid")
    given = {n: tables.read_table(spark, where, n) for n in names}
    log = AccessLog.start(tables.read_table(spark, where, "logacesso"), str(tmp_path / "log"))
    report = mutations.erase_patients(*given.values(), log, str(tmp_path / "b"), "ana", AT)
    assert_same(report, duck(where).sql(mutations.PATIENT_ERASURE_SQL).fetchall())
    sums = report.agg(*[F.sum(c) for c in report.columns[1:]]).first()
    erased = {r.id_paciente for r in report.collect()}
    for name, gone in zip(names[1:], sums):
        left = spark.read.parquet(str(tmp_path / "b" / name))
        assert left.columns == given[name].columns and given[name].count() - left.count() == gone
        assert name == "cepacovid" or not erased & {r.id_paciente for r in left.select("id_paciente").distinct().collect()}
    logged = Counter((r.tabela, r.operacao) for r in log.read().where(F.col("autor") == "ana").collect())
    assert logged == Counter({(n, "DELETE"): g for n, g in zip(names[1:4], sums) if g})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_histories_follow_changed_ids(spark, data_root, scale, tmp_path):
    where = tables_dir(data_root, scale)
    names = ("pacientes_mudancas", "pacientes", "exames", "desfechos")
    given = {n: tables.read_table(spark, where, n) for n in names}
    log = AccessLog.start(tables.read_table(spark, where, "logacesso"), str(tmp_path / "log"))
    got = mutations.rekey_histories(spark, *given.values(), log, str(tmp_path / "b"), "ana", AT)
    counts = {n: Counter(r["id_paciente"] for r in _rows(where, n)) for n in names[2:]}
    follow = {k: [k, 0] for k in counts["exames"] | counts["desfechos"] if k is not None}
    replay_patients(where, follow)
    assert {tuple(r) for r in got.collect()} == {(k, now, counts["exames"][k], counts["desfechos"][k]) for k, (now, _) in follow.items() if now != k}
    logged = Counter(r.tabela for r in log.read().where("autor = 'ana' and operacao = 'UPDATE'").collect())
    for name in names[2:]:
        after = Counter(r.id_paciente for r in spark.read.parquet(str(tmp_path / "b" / name)).collect())
        want = Counter()
        for k, n in counts[name].items():
            want[follow[k][0] if k is not None else None] += n
        assert after == want
        assert logged[name] == sum(n * follow[k][1] for k, n in counts[name].items() if k is not None)


def test_audited_mutations_return_the_whole_log(spark, data_root):
    where = tables_dir(data_root, "sf0.01")
    rows = jobs.audited_mutations(spark, where).collect()
    old = _rows(where, "logacesso")
    outcomes = [tuple(r.values()) for r in _rows(where, "desfechos")]
    want = Counter((r["operacao"].rstrip(" "), r["tabela"].rstrip(" ")) for r in old)
    want += Counter((op, "exames") for op in replay_exams(where)[2]) + Counter((op, "pacientes") for op in replay_patients(where)[2])
    want += Counter({("DELETE", "desfechos"): len(outcomes) - len(set(outcomes))})
    assert Counter((r.operacao, r.tabela) for r in rows) == want and len({r.id for r in rows}) == len(rows)
    new = [r for r in rows if r.id > max(o["id"] for o in old)]
    assert len(new) == len(rows) - len(old) and len({r.carimbo_de_tempo for r in new}) == 3


def test_log_rules(spark):
    rows = [(1, "a" * 50 + " ", AT, "INSERT", "exames"), (2, "é" * 51, AT, "DELETE   ", "exames"), (2, "a", AT, "INSERTED!", None),
            (None, "a", AT, "INSERT", "exames"), (None, "a", None, "INSERT", "exames")]
    got = mutations.access_log_violations(spark.createDataFrame(rows, schemas.LOGACESSO))
    assert sorted((r.id or 0, r.motivo) for r in got.collect()) == [
        (0, "nulo"), (0, "nulo"), (2, "chave_repetida"), (2, "chave_repetida"), (2, "largura"), (2, "largura"), (2, "nulo")]
