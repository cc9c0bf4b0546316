"""Infections, stays, vaccines and measurements on hand-worked rows, and with one patient holding a third of all rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentinela import jobs
from sentinela.functions.rules import PCR_EXAM, SEROLOGY_EXAM
from sentinela.plans import infections, measurements, vaccination, wards
from sentinela.sources import schemas, tables

from .conftest import assert_same, duck, tables_dir


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def table(spark, name, *rows):
    """Rows given as dictionaries of the columns that matter; the others are NULL."""
    schema = schemas.SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def positives(spark, *rows):
    """Positive COVID results: (patient, day)."""
    return table(spark, "exames", *[
        {"id_exame": i, "id_paciente": p, "dt_coleta": d and day(d), "de_exame": PCR_EXAM, "de_resultado": "Detectado"}
        for i, (p, d) in enumerate(rows)])


def stay_rows(spark, *rows):
    """Inpatient outcomes: (hospital, patient, visit, admitted, left, outcome)."""
    return table(spark, "desfechos", *[
        {"id_hospital": h, "id_paciente": p, "id_atendimento": v, "dt_atendimento": a and day(a),
         "dt_desfecho": b and day(b), "de_desfecho": o, "de_tipo_atendimento": "Internado "}
        for h, p, v, a, b, o in rows])


def got(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def test_a_pause_of_more_than_ninety_days_starts_an_episode(spark):
    exams = positives(spark, ("a", "2020-01-01"), ("a", "2020-03-31"), ("a", "2020-03-31"), ("a", "2020-06-30"),
                      ("b", "2020-05-05"), ("b", None), (None, "2020-05-05"))
    assert got(infections.infection_episodes(exams)) == [
        ("a", 1, day("2020-01-01"), day("2020-03-31"), 3, None),
        ("a", 2, day("2020-06-30"), day("2020-06-30"), 1, 91),
        ("b", 1, day("2020-05-05"), day("2020-05-05"), 1, None)]


def test_survival_counts_lost_patients_until_last_seen(spark):
    exams = positives(spark, *[(p, "2020-01-01") for p in "abcde"])
    outcomes = stay_rows(
        spark, (1, "a", "1", "2020-01-02", "2020-01-06", "Óbito após 48h"), (1, "b", "1", "2020-01-01", "2020-01-04", "Alta"),
        (1, "c", "1", "2020-01-01", "2020-01-11", "óbito"), (1, "c", "1", "2019-12-01", "2019-12-02", "Óbito"),
        (1, "d", "1", "2019-12-01", "2019-12-30", "Óbito"))
    # b is seen for 3 days, a dies on day 5, c on day 10; d was last seen before the test, e never.
    assert got(infections.survival_after_positive(exams, outcomes)) == [(5, 2, 1, 0.5), (10, 1, 1, 0.0)]


def test_serology_is_counted_by_whole_weeks_since_the_first_positive_pcr(spark):
    exams = table(spark, "exames", *[
        {"id_exame": i, "id_paciente": p, "dt_coleta": day(d), "de_exame": e, "de_resultado": r}
        for i, (p, d, e, r) in enumerate([
            ("a", "2020-01-01", PCR_EXAM, "Detectado"), ("a", "2020-01-07", SEROLOGY_EXAM, "Não reagente"),
            ("a", "2020-01-08", SEROLOGY_EXAM, "Reagente"), ("a", "2020-01-09", SEROLOGY_EXAM, "Não reagente"),
            ("b", "2020-01-01", PCR_EXAM, "Detectado"), ("b", "2020-01-10", SEROLOGY_EXAM, None),
            ("c", "2020-01-01", PCR_EXAM, "Não detectado"), ("c", "2020-01-10", SEROLOGY_EXAM, "Reagente")])])
    assert got(infections.serology_after_pcr(exams)) == [(0, 1, 0, 0.0), (1, 2, 1, 50.0)]


def test_census_counts_revised_and_open_stays_once(spark):
    outcomes = stay_rows(
        spark, (1, "a", "1", "2020-01-01", "2020-01-02", "Alta"), (1, "a", "1", "2020-01-01", "2020-01-03", "Alta"),
        (None, "b", "2", "2020-01-02", None, None), (1, "c", "3", "2020-01-05", "2020-01-01", "Alta"), (1, "c", "4", None, None, None))
    assert got(wards.daily_inpatient_census(outcomes)) == [
        (None, day("2020-01-01"), 0, 0, 0), (None, day("2020-01-02"), 1, 0, 1), (None, day("2020-01-03"), 0, 0, 1),
        (1, day("2020-01-01"), 1, 0, 1), (1, day("2020-01-02"), 0, 0, 1), (1, day("2020-01-03"), 0, 1, 1)]


def test_hospital_onset_takes_the_latest_stay_of_at_least_fourteen_days(spark):
    exams = positives(spark, ("a", "2020-02-01"), ("b", "2020-02-01"), ("c", "2020-02-01"))
    outcomes = stay_rows(
        spark, (1, "a", "1", "2020-01-01", None, None), (1, "a", "2", "2020-01-18", "2020-02-01", "Alta"),
        (1, "a", "3", "2020-01-19", "2020-03-01", "Alta"), (1, "b", "4", "2020-01-01", "2020-01-31", "Alta"),
        (1, "c", "5", "2020-01-10", None, None), (1, "c", "5", "2020-01-10", "2020-01-12", "Alta"))
    assert got(wards.hospital_onset_cases(exams, outcomes)) == [
        ("a", day("2020-02-01"), day("2020-01-18"), 14), ("c", day("2020-02-01"), day("2020-01-10"), 22)]


def test_readmission_is_another_stay_within_thirty_days(spark):
    exams = positives(spark, ("a", "2020-01-10"))
    outcomes = stay_rows(
        spark, (1, "a", "1", "2020-01-01", "2020-01-05", "Alta"), (2, "a", "2", "2020-01-05", "2020-01-20", "Alta"),
        (1, "a", "3", "2020-02-19", None, None), (1, "b", "4", "2020-01-01", "2020-01-02", "Óbito"),
        (1, "b", "5", "2020-01-03", "2020-01-31", "Alta"), (1, "b", "6", "2020-01-31", "2020-02-01", "Alta"))
    # a's first stay ends before the positive result; the next begins the same day and so is no return.
    assert got(wards.readmissions(outcomes, exams)) == [
        (day("2020-01-01"), False, 2, 0, 0.0), (day("2020-01-01"), True, 1, 1, 100.0), (day("2020-02-01"), False, 1, 0, 0.0)]


def test_last_dose_before_a_positive_result(spark):
    exams = positives(spark, ("a", "2021-03-01"), ("a", "2021-02-01"), ("a", "2021-01-01"), ("b", "2021-03-01"))
    doses = table(spark, "vacinacaocovid_datada", *[
        {"id_paciente": p, "vacina": "x", "dose": "1", "dt_aplicacao": d and day(d)}
        for p, d in [("a", "2021-01-01"), ("a", "2021-01-01"), ("a", "2021-02-01"), ("a", None), ("b", "2021-03-01"), (None, "2021-01-01")]])
    assert got(vaccination.positives_after_vaccination(exams, doses)) == [
        (0, "a", day("2021-03-01"), day("2021-02-01"), 28, 2), (1, "a", day("2021-02-01"), day("2021-01-01"), 31, 1)]


def test_incidence_moves_patients_to_vaccinated_from_the_next_month(spark):
    patients = table(spark, "pacientes", *[{"id_paciente": p} for p in "abcd"])
    exams = positives(spark, ("a", "2021-01-15"), ("b", "2021-03-02"), ("b", "2021-04-02"), ("x", "2021-02-01"))
    doses = table(spark, "vacinacaocovid_datada", *[
        {"id_paciente": p, "dt_aplicacao": day(d)} for p, d in [("a", "2021-02-01"), ("b", "2021-03-01"), ("c", "2021-02-28"), ("c", "2021-01-31")]])
    assert [(r[0], r[1], r[2], r[3]) for r in got(vaccination.incidence_by_vaccination_status(exams, patients, doses))] == [
        (day("2021-01-01"), False, 4, 1), (day("2021-03-01"), False, 2, 1), (day("2021-03-01"), True, 1, 0)]


@pytest.mark.parametrize("result,reference,expected", [
    ("4.000", "4.000 a 11.000", (4000.0, 4000.0, 11000.0, "dentro")),
    (" 7,34 ", "7,35 A 7,45", (7.34, 7.35, 7.45, "abaixo")),
    ("12", "1 a 11,9", (12.0, 1.0, 11.9, "acima")),
    ("5", "Inferior a 5,0", (5.0, None, 5.0, "acima")),
    ("4,9", "inferior a 5,0", (4.9, None, 5.0, "dentro")),
    ("4.00", "1 a 9", None), ("-4", "1 a 9", None), ("+4", "1 a 9", None), ("٤", "1 a 9", None), ("4\n", "1 a 9", None),
    ("4", "9 a 1", None), ("4", "até 9", None), ("4", "", None), ("4", None, None), (None, "1 a 9", None), ("", "1 a 9", None),
])
def test_results_against_their_range(spark, result, reference, expected):
    exams = table(spark, "exames", {"id_exame": 1, "de_resultado": result, "de_valor_referencia": reference})
    assert got(measurements.results_against_reference_range(exams)) == ([(1, *expected)] if expected else [])


def test_levels_tell_patients_apart_by_any_positive_result(spark):
    rows = [("a", PCR_EXAM, "Detectado", None, None), ("a", "hemograma", "10", "Hb ", "g"), ("a", "hemograma", "12,5", "hb", "g"),
            ("b", "hemograma", "8", "hb", "g"), ("b", "hemograma", "ausente", "hb", None), (None, "hemograma", "1", "hb", "g")]
    exams = table(spark, "exames", *[
        {"id_exame": i, "id_paciente": p, "de_exame": e, "de_resultado": r, "de_analito": a, "cd_unidade": u}
        for i, (p, e, r, a, u) in enumerate(rows)])
    assert got(measurements.analyte_levels_by_covid_status(exams)) == [
        ("hb", None, False, 0, 1, None, None, None), ("hb", "g", False, 1, 0, 8.0, 8.0, 8.0), ("hb", "g", True, 2, 0, 11.25, 10.0, 12.5)]


@pytest.fixture(scope="module")
def crowded(spark, data_root, tmp_path_factory):
    """The sf0.01 tables with a third of the results, visits and doses moved to one patient."""
    where, source = str(tmp_path_factory.mktemp("crowded")), tables_dir(data_root, "sf0.01")
    busy = tables.read_table(spark, source, "pacientes").agg(F.min("id_paciente")).first()[0]
    for name in schemas.SCHEMAS:
        df = tables.read_table(spark, source, name)
        if name in ("exames", "desfechos", "vacinacaocovid_datada"):
            moved = F.xxhash64(*df.columns) % 3 == 0
            df = df.withColumn("id_paciente", F.when(moved, F.lit(busy)).otherwise(F.col("id_paciente")))
        df.coalesce(1).write.parquet(tables.table_path(where, name))
    return where


@pytest.mark.parametrize("job,sql", [
    (jobs.infection_episodes, infections.INFECTION_EPISODES_SQL),
    (jobs.survival_after_positive, infections.SURVIVAL_AFTER_POSITIVE_SQL),
    (jobs.serology_after_pcr, infections.SEROLOGY_AFTER_PCR_SQL),
    (jobs.daily_inpatient_census, wards.DAILY_INPATIENT_CENSUS_SQL),
    (jobs.hospital_onset_cases, wards.HOSPITAL_ONSET_CASES_SQL),
    (jobs.readmissions, wards.READMISSIONS_SQL),
    (jobs.positives_after_vaccination, vaccination.POSITIVES_AFTER_VACCINATION_SQL),
    (jobs.incidence_by_vaccination_status, vaccination.INCIDENCE_BY_VACCINATION_STATUS_SQL),
    (jobs.analyte_levels_by_covid_status, measurements.ANALYTE_LEVELS_BY_COVID_STATUS_SQL),
], ids=lambda c: getattr(c, "__name__", ""))
def test_one_patient_with_a_third_of_all_rows(spark, crowded, job, sql):
    result = job(spark, crowded)
    rows = duck(crowded, folders=True).sql(sql).fetchall()
    assert rows
    assert_same(result, rows)
