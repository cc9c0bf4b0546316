"""Physical plans: filters reach the scan, the flag layout prunes, nothing runs in Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from sentinela import jobs
from sentinela.plans import layout
from sentinela.sources import tables

from .conftest import tables_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def where(data_root):
    return tables_dir(data_root, "sf0.01")


def test_month_is_a_pushed_date_range(spark, where):
    plan = plan_text(jobs.positives_by_age(spark, where))
    assert "GreaterThanOrEqual(dt_coleta,2020-12-01)" in plan and "LessThan(dt_coleta,2021-01-01)" in plan
    assert "ReadSchema: struct<id_paciente:string,dt_coleta:date,de_exame:string,de_resultado:string>" in plan


def test_origin_is_pushed_and_top20_is_a_top_k(spark, where):
    assert "EqualTo(de_origem,Unidades de Internação)" in plan_text(jobs.inpatient_records(spark, where))
    assert "TakeOrderedAndProject" in plan_text(jobs.inpatient_records_top20(spark, where))


def test_flag_layout_prunes_partitions(spark, where, tmp_path):
    path = str(tmp_path / "layout")
    layout.exam_flag_layout(tables.read_table(spark, where, "exames"), path)
    inpatient = plan_text(layout.inpatient_exams(spark, path))
    covid = plan_text(layout.covid_exams(spark, path))
    assert "PartitionFilters: [isnotnull(fl_internacao" in inpatient and "fl_internacao#" in inpatient
    assert "PartitionFilters: [isnotnull(fl_covid" in covid


@pytest.mark.parametrize("name", ["check_strain_positive", "check_foreign_key_strains"])
def test_exams_are_cut_to_the_strains_before_they_are_compared(spark, where, name):
    plan = plan_text(getattr(jobs, name)(spark, where))
    assert "LeftSemi" in plan and "LeftAnti" in plan


ANALYSES = [
    "inpatient_records", "positives_by_age", "positives_by_age_month", "covid_exam_counts",
    "positives_by_exam_literal", "positivity_rate", "positives_by_month", "exam_trend_weekly",
    "positives_by_hospital_month", "first_positive_per_patient", "new_cases_by_month", "weekly_positive_change",
    "exam_volume_by_origin_month", "patient_lab_summary", "classify_results", "deaths_by_age",
    "pcr_serology_concordance", "strains_by_month", "vaccination_positivity", "password_verify",
    "password_consistency_check", "check_strain_positive", "check_foreign_key_exams", "positives_by_sex_month",
    "positives_by_state_month", "infection_episodes", "survival_after_positive", "serology_after_pcr",
    "daily_inpatient_census", "hospital_onset_cases", "readmissions", "positives_after_vaccination",
    "incidence_by_vaccination_status", "results_against_reference_range", "analyte_levels_by_covid_status",
]


@pytest.mark.parametrize("name", ANALYSES)
def test_no_cartesian_product_or_python(spark, where, name):
    plan = plan_text(getattr(jobs, name)(spark, where))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
