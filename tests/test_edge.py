"""Small hand-built tables with odd rows: the text rules, the analyses, constraints and hashing.

The rows are made up for these tests; the expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentinela.functions import crypt
from sentinela.functions.rules import derived_secret, is_positive_result
from sentinela.operators import changes, constraints
from sentinela.plans import analyses as A
from sentinela.plans import audited, passwords, validation
from sentinela.sources import schemas

D = dt.date


def full(spark, schema, rows, cols):
    """A DataFrame of ``schema`` with the given columns filled and the rest NULL."""
    small = spark.createDataFrame(rows, ", ".join(f"{c} {schema[c].dataType.simpleString()}" for c in cols))
    return small.select(*[(F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in schema.fields])


@pytest.fixture(scope="module")
def edge(spark):
    pac = full(spark, schemas.PACIENTES, [
        ("p1", "F", 1980), ("p2", "M", 1980), ("p3", "F", 1950),
        ("p4", "M", None), ("p5", "F", 2000), ("p6", "M", 1990),
    ], ["id_paciente", "ic_sexo", "aa_nascimento"])
    disclaimer = "reagente. a dinâmica de produção de anticorpos na covid-19 ainda não é bem estabelecida"
    ex = full(spark, schemas.EXAMES, [
        (1, "p1", "a1", D(2020, 12, 1), "ward", "covid pcr", "Detectado"),
        (2, "p1", "a1", D(2020, 12, 31), "ward", "covid pcr", "resultado POSITIVO"),
        (3, "p2", "a3", D(2020, 12, 10), "lab", "covid sero", "reagente"),
        (4, "p3", "a4", D(2020, 12, 10), "lab", "covid pcr", "não detectado"),
        (5, "p3", "a4", D(2020, 12, 11), "lab", "covid sero", disclaimer),
        (6, "p4", "a5", D(2020, 12, 15), "ward", "covid sero", "Amostra reagente"),
        (7, "p5", "a6", D(2020, 11, 30), "lab", "covid pcr", "detectado"),
        (8, "p5", "a7", D(2021, 12, 5), "lab", "covid sero", "detectados anticorpos igg"),
        (9, "p2", "a3", D(2020, 12, 10), "lab", "hepatite b", "reagente"),
        (10, "p2", "a3", D(2021, 1, 1), "ward", "covid pcr", None),
        (11, "p3", "a4", D(2021, 1, 3), "lab", "rapid COVID", "falso positivo"),
        (12, "p3", "a4", D(2021, 1, 4), "lab", "rapid COVID", " detectado"),
    ], ["id_exame", "id_paciente", "id_atendimento", "dt_coleta", "de_origem", "de_exame", "de_resultado"])
    des = full(spark, schemas.DESFECHOS, [("p1", "a1"), ("p1", "a2"), ("p2", "a3"), ("p3", "a4")],
               ["id_paciente", "id_atendimento"])
    vac = full(spark, schemas.VACINACAOCOVID, [
        ("p1", "vac_a", "1"), ("p1", "vac_a", "2"), ("p6", "vac_b", "1"),
        ("p9", "vac_b", "1"), (None, "vac_b", "1"), ("p2", "vac_a", "10"),
    ], ["id_paciente", "vacina", "dose"])
    cep = full(spark, schemas.CEPACOVID, [(1, "gamma"), (4, "delta"), (9, "delta"), (99, "alpha")],
               ["id_exame", "cepa"])
    return pac, ex, des, vac, cep


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_positive_rule(edge):
    _, ex, *_ = edge
    got = {r["id_exame"]: r["p"] for r in ex.select("id_exame", is_positive_result().alias("p")).collect()}
    assert [k for k, v in got.items() if v is True] == [1, 2, 3, 6, 7, 8, 9, 11]
    assert got[10] is None
    assert [k for k, v in got.items() if v is False] == [4, 5, 12]


def test_inpatient_fan_out(edge):
    pac, ex, des, *_ = edge
    assert A.inpatient_records(ex, pac, des, origin="ward").count() == 5
    assert A.inpatient_records_by_visit(ex, pac, des, origin="ward").count() == 3


def test_positives_by_age_and_month(edge):
    pac, ex, *_ = edge
    assert rows(A.positives_by_age(pac, ex, "2020-12"), "idade", "casos_positivos") == [(40, 2), (None, 1)]
    assert rows(A.positives_by_month(ex), "mes", "casos_positivos") == [(1, 1), (11, 1), (12, 4)]


def test_exam_counts_literal_and_intended(edge):
    _, ex, *_ = edge
    assert rows(A.covid_exam_counts(ex), "de_exame", "quantidade") == [
        ("covid pcr", 5), ("covid sero", 4), ("rapid COVID", 2)]
    assert rows(A.positives_by_exam_literal(ex, "covid pcr", "covid sero"), "de_exame", "casos_positivos") == [
        ("covid pcr", 4), ("covid sero", 3)]
    assert rows(A.positives_by_exam(ex, ["covid pcr", "covid sero"]), "de_exame", "casos_positivos") == [
        ("covid pcr", 2), ("covid sero", 3)]
    assert rows(A.positivity_rate_literal(ex, "covid pcr", "covid sero"), "de_exame", "percentual") == [
        ("covid pcr", 80.0), ("covid sero", 75.0)]
    assert rows(A.positivity_rate(ex, ["covid pcr", "covid sero"]), "de_exame", "percentual") == [
        ("covid pcr", 40.0), ("covid sero", 75.0)]


def test_trends_keep_years_apart(edge):
    _, ex, *_ = edge
    assert rows(A.exam_trend(ex, "month"), "periodo", "quantidade", "casos_positivos") == [
        (D(2020, 11, 1), 1, 1), (D(2020, 12, 1), 6, 3), (D(2021, 1, 1), 3, 1), (D(2021, 12, 1), 1, 1)]
    weekly = {r["periodo"]: (r["quantidade"], r["casos_positivos"]) for r in A.exam_trend(ex, "week").collect()}
    assert weekly[D(2020, 12, 28)] == (3, 2)


def test_weekly_change_fills_empty_weeks(edge):
    _, ex, *_ = edge
    got = A.weekly_positive_change(ex).orderBy("periodo").collect()
    assert got[0]["periodo"] == D(2020, 11, 30) and got[-1]["periodo"] == D(2021, 11, 29)
    assert len(got) == 53 and all(r["periodo"].weekday() == 0 for r in got)
    assert got[0]["casos_semana_anterior"] == 0
    assert all(r["variacao"] == r["casos_positivos"] - r["casos_semana_anterior"] for r in got)


def test_constraints_on_candidate_batches(edge):
    pac, ex, _, vac, cep = edge
    assert rows(validation.check_not_null_vaccinations(vac), "id_paciente") == [(None,)]
    assert rows(validation.check_length_doses(vac), "dose") == [("10",)]
    assert rows(validation.check_foreign_key_vaccinations(vac, pac), "id_paciente") == [("p9",)]
    assert rows(validation.check_foreign_key_strains(cep, ex), "id_exame") == [(99,)]
    assert rows(validation.check_strain_positive(cep, ex), "id_exame") == [(4,), (9,), (99,)]
    reasons = rows(validation.vaccination_violations(vac, pac), "id_paciente", "motivo")
    assert reasons == sorted([(None, "nulo"), ("p2", "largura"), ("p9", "orfao")], key=repr)


def test_cascades(spark, edge):
    *_, vac, _ = edge
    deleted = spark.createDataFrame([("p1",)], "id_paciente string")
    assert constraints.cascade_delete(vac, deleted, ["id_paciente"]).count() == 4
    renamed = spark.createDataFrame([("p1", "p1b")], "id_paciente string, novo string")
    got = constraints.cascade_update(vac, renamed, "id_paciente")
    assert rows(got.where(F.col("vacina") == "vac_a"), "id_paciente", "dose") == [
        ("p1b", "1"), ("p1b", "2"), ("p2", "10")]


def test_primary_key_counts_distinct_rows(spark):
    out = full(spark, schemas.DESFECHOS, [("p1", "a1", "Alta"), ("p1", "a1", "Alta"), ("p1", "a2", "Alta"),
                                          ("p1", "a2", "Óbito"), (None, "a3", "Alta")],
               ["id_paciente", "id_atendimento", "de_desfecho"])
    got = rows(constraints.check_primary_key(out, ["id_paciente", "id_atendimento"]),
               "id_paciente", "id_atendimento", "n_linhas", "n_distintas")
    assert got == sorted([("p1", "a1", 2, 1), ("p1", "a2", 2, 2), (None, "a3", 1, 1)], key=repr)


# Vectors of md5-crypt; they agree with other implementations of the algorithm.
HASH_VECTORS = [
    ("hello", "$1$abcdefgh", "$1$abcdefgh$rwnEbRiN0agqVgZBovWNQ/"),
    ("pão&*ˆ", "$1$Zy./0189", "$1$Zy./0189$ps0i/waVmXs1BrqwUB.if1"),
    ("p1F1980", "$1$saltsalt", "$1$saltsalt$b7mPi834510YpisYGZcKL."),
    ("p4M", "$1$saltsalt", "$1$saltsalt$.XH8YJOnFENcTDDvWzfaw1"),
]


def test_md5_crypt_vectors(spark):
    df = spark.createDataFrame(HASH_VECTORS, "s string, salt string, h string")
    got = df.select(crypt.crypt("s", "salt").alias("got"), "h").collect()
    assert all(r["got"] == r["h"] for r in got)


def test_hash_null_empty_and_verification(spark):
    df = spark.createDataFrame([("a1",), ("",), (None,), ("pão",)], "s string")
    hashed = df.select("s", crypt.hash_secret(F.col("s")).alias("h")).collect()
    by = {r["s"]: r["h"] for r in hashed}
    assert by[""] is None and by[None] is None
    assert all(by[s] and len(by[s]) == 34 and by[s].startswith("$1$") for s in ("a1", "pão"))
    check = spark.createDataFrame([
        ("a1", by["a1"]), ("a1 ", by["a1"]), ("A1", by["a1"]), (None, by["a1"]), ("a1", None),
        ("a1", "não é hash"), ("", by["a1"]), ("pão", by["pão"]),
    ], "s string, h string").select(crypt.secret_matches("s", "h").alias("ok")).collect()
    assert [r["ok"] for r in check] == [True, False, False, None, None, False, False, True]


def test_backfill_skips_null_parts_and_reports_empty_secrets(spark, tmp_path):
    pac = full(spark, schemas.PACIENTES, [("p1", "F", 1980), ("p4", "M", None), ("", None, None)],
               ["id_paciente", "ic_sexo", "aa_nascimento"])
    out = passwords.backfill_passwords(pac, str(tmp_path / "lote")).cache()
    ok = out.select("id_paciente", crypt.secret_matches(derived_secret(), F.col("senha")).alias("ok"))
    assert rows(ok, "id_paciente", "ok") == [("", None), ("p1", True), ("p4", True)]
    assert rows(out, "id_paciente", "senha") == rows(out, "id_paciente", "senha")


def test_rehearsal_leaves_table_and_drops_copy(spark, tmp_path):
    pac = full(spark, schemas.PACIENTES, [(f"p{i}", "F", 1980 + i) for i in range(8)],
               ["id_paciente", "ic_sexo", "aa_nascimento"])
    got = passwords.rehearse_backfill(spark, pac, str(tmp_path / "ensaio")).collect()
    assert len(got) == 5 and all(r["senha_certa"] is True and r["senha_errada"] is False for r in got)
    assert not (tmp_path / "ensaio" / "temp_pacientes").exists()
    assert pac.where(F.col("senha").isNotNull()).count() == 0


def test_six_statement_audit_scenario(spark, edge):
    pac, ex, des, *_ = edge
    log = spark.createDataFrame([], schemas.LOGACESSO)
    at = dt.datetime(2021, 7, 1, 9, 0)
    state = audited.AuditedTables(spark, {"pacientes": pac, "exames": ex, "desfechos": des}, log, actor="teste")
    new_patient = spark.createDataFrame([("pt", "F", 2000)], "id_paciente string, ic_sexo string, aa_nascimento int")
    state.run("pacientes", lambda t: changes.insert_rows(t, new_patient), at)
    state.run("exames", lambda t: changes.insert_rows(
        t, spark.createDataFrame([(10_000_000, "pt", "at")], "id_exame long, id_paciente string, id_atendimento string")), at)
    state.run("desfechos", lambda t: changes.insert_rows(
        t, spark.createDataFrame([("pt", "at")], "id_paciente string, id_atendimento string")), at)
    state.run("desfechos", lambda t: changes.delete_rows(
        t, (F.col("id_paciente") == "pt") & (F.col("id_atendimento") == "at")), at)
    state.run("exames", lambda t: changes.delete_rows(t, F.col("id_exame") == 10_000_000), at)
    state.run("pacientes", lambda t: changes.delete_rows(t, F.col("id_paciente") == "pt"), at)
    state.run("pacientes", lambda t: changes.delete_rows(t, F.col("id_paciente") == "ninguém"), at)
    state.run("pacientes", lambda t: changes.update_rows(t, {"ic_sexo": F.col("ic_sexo")},
                                                        F.col("id_paciente") == "p1"), at)
    got = [(r["id"], r["operacao"], r["tabela"]) for r in state.log.orderBy("id").collect()]
    assert [g[1:] for g in got] == [("INSERT", "pacientes"), ("INSERT", "exames"), ("INSERT", "desfechos"),
                                    ("DELETE", "desfechos"), ("DELETE", "exames"), ("DELETE", "pacientes"),
                                    ("UPDATE", "pacientes")]
    assert len({g[0] for g in got}) == 7
    assert state.tables["pacientes"].count() == 6 and state.tables["exames"].count() == 12


def test_delete_keeps_rows_whose_predicate_is_null(spark):
    t = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    assert changes.delete_rows(t, F.col("v") == "a").table.count() == 1
    assert rows(changes.delete_rows(t, F.col("v") != "a").table, "k") == [(1,), (2,)]


def test_salting_keeps_join_results(spark, data_root):
    from sentinela.operators.skew import salted_join
    from sentinela.sources import tables as T

    where = f"{data_root}/sf0.01"
    ex, pac, des = (T.read_table(spark, where, n) for n in ("exames", "pacientes", "desfechos"))
    for fn in (A.inpatient_records, A.inpatient_records_by_visit):
        got, want = fn(ex, pac, des, rows_per_task=7), fn(ex, pac, des)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = salted_join(ex, pac.select("id_paciente", "ic_sexo"), ["id_paciente"], how, rows_per_task=5)
        want = ex.join(pac.select("id_paciente", "ic_sexo"), ["id_paciente"], how)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_rows_of_a_hot_or_missing_key_are_spread(spark):
    from sentinela.operators.skew import PARTS, SALT, split_keys, spread_rows

    keys = F.when(F.col("id") % 3 == 0, F.lit("quente")).when(F.col("id") % 3 == 1, F.concat(F.lit("p"), F.col("id")))
    big = spark.range(30_000).select("id", keys.alias("chave"))
    split = split_keys(big, ["chave"], rows_per_task=500)
    assert rows(split, "chave", PARTS) == [("quente", 20)]
    per_task = (spread_rows(big, ["chave"], split).repartition(40, "chave", SALT)
                .groupBy(F.spark_partition_id()).count())
    counts = sorted(r["count"] for r in per_task.collect())
    assert counts[-1] < 4 * counts[len(counts) // 2]


def test_sha512_crypt_salt_hashes_and_verifies(spark):
    df = spark.createDataFrame([("segredo",)], "s string")
    row = df.select(crypt.hash_secret("s", crypt.fresh_salt(crypt.SHA512_PREFIX)).alias("h")).first()
    assert row["h"].startswith("$6$") and len(row["h"].split("$")[3]) == 86
    check = spark.createDataFrame([("segredo", row["h"]), ("outro", row["h"])], "s string, h string")
    assert [r["ok"] for r in check.select(crypt.secret_matches("s", "h").alias("ok")).collect()] == [True, False]
