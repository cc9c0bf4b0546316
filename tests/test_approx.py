"""Approximate answers against exact ones, and the flag layout against the flat table."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sentinela import jobs
from sentinela.functions.rules import lag_hours, month_start
from sentinela.plans import analyses as A
from sentinela.sources import schemas, tables

from .conftest import tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request, data_root):
    return tables_dir(data_root, request.param)


def test_approx_distinct_within_five_percent(spark, where):
    exams = tables.read_table(spark, where, "exames")
    exact = {r["periodo"]: r["casos_positivos"] for r in A.exam_trend(exams, "month").collect()
             if r["casos_positivos"] > 0}
    approx = {r["periodo"]: r["casos_positivos_aprox"] for r in A.approx_positives_by_month(exams).collect()}
    assert set(approx) == set(exact) | {p for p, v in approx.items() if v == 0}
    for p, v in exact.items():
        assert abs(approx[p] - v) <= 0.05 * v
    per_exam = exams.groupBy("de_exame").agg(F.countDistinct("id_paciente").alias("n"))
    got = {r["de_exame"]: r["pacientes_aprox"] for r in A.approx_patients_per_exam(exams).collect()}
    for r in per_exam.collect():
        assert abs(got[r["de_exame"]] - r["n"]) <= 0.05 * r["n"]


def test_quantiles_within_one_percent_of_rank(spark, where):
    exams = tables.read_table(spark, where, "exames").where(F.col("dt_coleta").isNotNull())
    lags = {}
    for r in exams.select(month_start().alias("p"), lag_hours().alias("l")).collect():
        lags.setdefault(r["p"], []).append(r["l"])
    for r in A.approx_arrival_lag_quantiles(exams).collect():
        values = sorted(lags[r["periodo"]])
        n = len(values)
        for q, col in ((0.5, "p50_horas"), (0.9, "p90_horas"), (0.99, "p99_horas")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r["periodo"], q)


def test_layout_answers_equal_flat_table(spark, where):
    flat = jobs.inpatient_records(spark, where)
    from_layout = jobs.inpatient_records_from_layout(spark, where)
    assert flat.count() == from_layout.count() and flat.exceptAll(from_layout).count() == 0
    covid = jobs.covid_exam_subset(spark, where)
    want = A.covid_exam_counts(tables.read_table(spark, where, "exames")).agg(F.sum("quantidade")).first()[0]
    assert covid.count() == want
    assert covid.columns == schemas.EXAMES.fieldNames()
    ages, from_covid = jobs.positives_by_age(spark, where), jobs.positives_by_age_from_layout(spark, where)
    assert sorted(map(str, from_covid.collect())) == sorted(map(str, ages.collect()))


def test_layout_is_stored_again_only_after_its_source_changed(spark, where, tmp_path):
    exams = tables.read_table(spark, where, "exames").where("de_exame is not null").limit(50)
    source = tables.table_path(str(tmp_path), "exames")
    exams.write.parquet(source)
    folders = [set(jobs.covid_exam_subset(spark, str(tmp_path)).inputFiles()) for _ in range(2)]
    assert folders[0] == folders[1]
    before = jobs.covid_exam_subset(spark, str(tmp_path)).count()
    exams.write.mode("append").parquet(source)
    assert jobs.covid_exam_subset(spark, str(tmp_path)).count() == 2 * before
