"""Validated loads: declared schemas are enforced, and batches are appended whole or not at all."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sentinela.plans import validation
from sentinela.sources import schemas, tables

from .conftest import tables_dir


def test_ingest_refuses_a_file_with_other_types(spark, tmp_path):
    path = str(tmp_path / "exames.parquet")
    pq.write_table(pa.table({"id_exame": pa.array(["1"]), "id_paciente": pa.array(["p"])}), path)
    patients = spark.createDataFrame([], schemas.PACIENTES)
    with pytest.raises(ValueError, match="declared schema"):
        validation.exam_ingest(spark, path, patients, str(tmp_path / "lote"))


def test_ingest_refuses_a_table_with_one_odd_file(spark, data_root, tmp_path):
    path = str(tmp_path / "exames.parquet")
    exams = tables.read_table(spark, tables_dir(data_root, "sf0.01"), "exames").limit(5)
    exams.write.parquet(path)
    exams.withColumn("id_exame", F.col("id_exame").cast("string")).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="declared schema"):
        validation.exam_ingest(spark, path, spark.createDataFrame([], schemas.PACIENTES), str(tmp_path / "lote"))


def test_ingest_splits_clean_from_quarantined(spark, data_root, tmp_path):
    where = tables_dir(data_root, "odd")
    run = str(tmp_path / "lote")
    violations = validation.exam_ingest(spark, tables.table_path(where, "exames"),
                                        tables.read_table(spark, where, "pacientes"), run)
    clean = spark.read.parquet(f"{run}/exames")
    quarantined = spark.read.parquet(f"{run}/exames_quarentena")
    total = tables.read_table(spark, where, "exames").count()
    assert clean.count() + quarantined.count() == total
    assert [f.name for f in clean.schema] == schemas.EXAMES.fieldNames()
    assert quarantined.count() <= violations.count()
    assert (quarantined.count() == 0) == (violations.count() == 0)
    assert clean.where(F.col("dt_coleta").isNull() | F.col("id_paciente").isNull()).count() == 0


@pytest.mark.parametrize("sent_keys", [None, 0])
def test_ingest_moves_exams_only_for_many_bad_keys(spark, tmp_path, monkeypatch, sent_keys):
    if sent_keys is not None:
        monkeypatch.setattr(validation, "SENT_KEYS", sent_keys)
    day = dt.date(2021, 1, 2)
    rows = [(1, "a", day), (2, "a", None), (3, "x", day), (4, None, day), (5, "b", day), (5, "y", None), (None, "b", day), (None, "x", day)]
    exams = spark.createDataFrame(rows, "id_exame long, id_paciente string, dt_coleta date")
    patients = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id_paciente string")
    checked = validation.exam_ingest_rules(exams, patients, str(tmp_path / "lote"))
    moved = "hashpartitioning" in checked._jdf.queryExecution().executedPlan().toString()
    assert moved == (sent_keys == 0)
    want = [[], ["data_nula"], ["paciente_inexistente"], ["paciente_nulo"], ["chave_repetida"],
            ["chave_repetida", "paciente_inexistente", "data_nula"], ["chave_nula"], ["chave_nula", "paciente_inexistente"]]
    assert Counter((*r[:3], tuple(r.motivos)) for r in checked.collect()) == Counter((*r, tuple(w)) for r, w in zip(rows, want))


def test_batch_with_violations_writes_nothing(spark, data_root, tmp_path):
    where = tables_dir(data_root, "sf0.01")
    batch = tables.read_table(spark, where, "vacinacaocovid")
    patients = tables.read_table(spark, where, "pacientes")
    run = str(tmp_path / "lote")
    quarantine = validation.validate_and_append(spark, batch, validation.vaccination_violations(batch, patients),
                                                run, "vacinacaocovid", schemas.VACINACAOCOVID)
    assert quarantine.count() > 0
    assert spark.read.parquet(f"{run}/vacinacaocovid").count() == 0


def test_clean_batch_is_appended(spark, data_root, tmp_path):
    where = tables_dir(data_root, "sf0.01")
    patients = tables.read_table(spark, where, "pacientes")
    batch = (tables.read_table(spark, where, "vacinacaocovid")
             .join(patients.select("id_paciente"), "id_paciente", "left_semi")
             .where(F.col("vacina").isNotNull() & F.col("dose").isNotNull() & (F.length(F.rtrim("dose")) <= 1)))
    run = str(tmp_path / "lote")
    for _ in range(2):
        quarantine = validation.validate_and_append(spark, batch, validation.vaccination_violations(batch, patients),
                                                    run, "vacinacaocovid", schemas.VACINACAOCOVID)
        assert quarantine.count() == 0
    assert spark.read.parquet(f"{run}/vacinacaocovid").count() == 2 * batch.count()
