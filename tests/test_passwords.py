"""The insert trigger over the patient feed, and password checks on the real tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sentinela.functions import crypt
from sentinela.functions.rules import derived_secret
from sentinela.operators.audit import AccessLog
from sentinela.plans import passwords
from sentinela.sources import tables

from .conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_insert_with_password_matches_a_replay(spark, data_root, scale, tmp_path):
    where = tables_dir(data_root, scale)
    batch = str(tmp_path / "lote")
    earlier = tables.read_table(spark, where, "logacesso")
    whole_log = AccessLog.start(earlier, str(tmp_path / "log"))
    inserted = passwords.insert_patients_with_password(
        spark, tables.read_table(spark, where, "pacientes"), tables.read_table(spark, where, "pacientes_mudancas"),
        whole_log, batch, actor="carga")

    known = {r["id_paciente"] for r in pq.read_table(f"{where}/pacientes.parquet").to_pylist()}
    seen, events = set(), []
    for r in pq.read_table(f"{where}/pacientes_mudancas.parquet").to_pylist():
        if r["nr_evento"] not in seen and r["operacao"].strip(" ").upper() == "INSERT":
            seen.add(r["nr_evento"])
            events.append(r)
    accepted = {}
    for e in sorted(events, key=lambda e: (e["ts_evento"], e["nr_evento"])):
        if e["id_paciente"] is not None and e["id_paciente"] not in known and e["id_paciente"] not in accepted:
            accepted[e["id_paciente"]] = e

    rows = inserted.collect()
    assert {r["id_paciente"] for r in rows} == set(accepted) and len(rows) == len(accepted)
    for r in rows:
        assert r["aa_nascimento"] == accepted[r["id_paciente"]]["aa_nascimento"]
    assert inserted.where(~crypt.secret_matches(derived_secret(), F.col("senha"))).count() == 0

    snapshot = spark.read.parquet(f"{batch}/pacientes")
    assert snapshot.count() == len(known) + len(accepted)
    log = whole_log.read().exceptAll(earlier).collect()
    last = max(r["id"] for r in pq.read_table(f"{where}/logacesso.parquet").to_pylist())
    assert len(log) == len(accepted) and len({r["id"] for r in log}) == len(log)
    assert all(r["id"] > last and r["operacao"] == "INSERT" and r["tabela"] == "pacientes" for r in log)
    assert len({r["carimbo_de_tempo"] for r in log}) <= 1
    refused = spark.read.parquet(f"{batch}/recusados")
    assert refused.count() == len(events) - len(accepted)


def test_consistency_check_flags_only_stale_or_malformed(spark, data_root, tmp_path):
    where = tables_dir(data_root, "sf0.01")
    fresh = passwords.backfill_passwords(tables.read_table(spark, where, "pacientes"), str(tmp_path / "b"))
    assert passwords.inconsistent_passwords(fresh).count() == 0
    stale = fresh.withColumn("ic_sexo", F.when(F.col("ic_sexo") == "F", F.lit("M")).otherwise(F.col("ic_sexo")))
    flipped = fresh.where(F.col("ic_sexo") == "F").count()
    assert passwords.inconsistent_passwords(stale).count() == flipped
