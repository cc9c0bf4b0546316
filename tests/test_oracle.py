"""Each query against its DuckDB statement, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from sentinela import jobs
from sentinela.plans import analyses as A
from sentinela.plans import feeds as FD
from sentinela.plans import contagion, infections, measurements, mutations, vaccination, wards
from sentinela.plans import passwords as P
from sentinela.plans import validation as V

from .conftest import assert_same, duck, tables_dir

CASES = [
    (jobs.inpatient_records, A.INPATIENT_RECORDS_SQL, False),
    (jobs.inpatient_records_top20, A.INPATIENT_RECORDS_TOP20_SQL, True),
    (jobs.inpatient_records_by_visit, A.INPATIENT_RECORDS_BY_VISIT_SQL, False),
    (jobs.positives_by_age, A.POSITIVES_BY_AGE_SQL, False),
    (jobs.positives_by_age_top20, A.POSITIVES_BY_AGE_TOP20_SQL, True),
    (jobs.positives_by_age_month, A.POSITIVES_BY_AGE_MONTH_SQL, False),
    (jobs.covid_exam_counts, A.COVID_EXAM_COUNTS_SQL, False),
    (jobs.positives_by_exam_literal, A.POSITIVES_BY_EXAM_LITERAL_SQL, False),
    (jobs.positives_by_exam, A.POSITIVES_BY_EXAM_SQL, False),
    (jobs.positivity_rate, A.POSITIVITY_RATE_SQL, False),
    (jobs.positivity_rate_literal, A.POSITIVITY_RATE_LITERAL_SQL, False),
    (jobs.positives_by_month, A.POSITIVES_BY_MONTH_SQL, True),
    (jobs.exam_trend_monthly, A.EXAM_TREND_MONTHLY_SQL, False),
    (jobs.exam_trend_weekly, A.EXAM_TREND_WEEKLY_SQL, False),
    (jobs.positives_by_hospital_month, A.POSITIVES_BY_HOSPITAL_MONTH_SQL, False),
    (jobs.first_positive_per_patient, A.FIRST_POSITIVE_PER_PATIENT_SQL, False),
    (jobs.new_cases_by_month, A.NEW_CASES_BY_MONTH_SQL, False),
    (jobs.weekly_positive_change, A.WEEKLY_POSITIVE_CHANGE_SQL, False),
    (jobs.exam_volume_by_origin_month, A.EXAM_VOLUME_BY_ORIGIN_MONTH_SQL, False),
    (jobs.patient_lab_summary, A.PATIENT_LAB_SUMMARY_SQL, False),
    (jobs.classify_results, A.CLASSIFY_RESULTS_SQL, False),
    (jobs.result_phrase_counts, A.RESULT_PHRASE_COUNTS_SQL, False),
    (jobs.result_arrival_lag, A.RESULT_ARRIVAL_LAG_SQL, False),
    (jobs.outcomes_distinct, A.OUTCOMES_DISTINCT_SQL, False),
    (jobs.positive_patient_outcomes, A.POSITIVE_PATIENT_OUTCOMES_SQL, False),
    (jobs.deaths_by_age, A.DEATHS_BY_AGE_SQL, False),
    (jobs.pcr_serology_concordance, A.PCR_SEROLOGY_CONCORDANCE_SQL, False),
    (jobs.strains_by_month, A.STRAINS_BY_MONTH_SQL, False),
    (jobs.vaccination_doses_per_patient, A.VACCINATION_DOSES_PER_PATIENT_SQL, False),
    (jobs.vaccination_positivity, A.VACCINATION_POSITIVITY_SQL, False),
    (jobs.length_of_stay_by_outcome, A.LENGTH_OF_STAY_BY_OUTCOME_SQL, False),
    (jobs.positives_by_sex_month, A.POSITIVES_BY_SEX_MONTH_SQL, False),
    (jobs.positives_by_state_month, A.POSITIVES_BY_STATE_MONTH_SQL, False),
    (jobs.strain_share_by_month, A.STRAIN_SHARE_BY_MONTH_SQL, False),
    (jobs.retest_after_negative, A.RETEST_AFTER_NEGATIVE_SQL, False),
    (jobs.infection_episodes, infections.INFECTION_EPISODES_SQL, False),
    (jobs.survival_after_positive, infections.SURVIVAL_AFTER_POSITIVE_SQL, False),
    (jobs.serology_after_pcr, infections.SEROLOGY_AFTER_PCR_SQL, False),
    (jobs.daily_inpatient_census, wards.DAILY_INPATIENT_CENSUS_SQL, False),
    (jobs.hospital_onset_cases, wards.HOSPITAL_ONSET_CASES_SQL, False),
    (jobs.readmissions, wards.READMISSIONS_SQL, False),
    (jobs.inpatient_contacts, contagion.INPATIENT_CONTACTS_SQL, False),
    (jobs.hospital_outbreaks, contagion.HOSPITAL_OUTBREAKS_SQL, False),
    (jobs.positives_after_vaccination, vaccination.POSITIVES_AFTER_VACCINATION_SQL, False),
    (jobs.incidence_by_vaccination_status, vaccination.INCIDENCE_BY_VACCINATION_STATUS_SQL, False),
    (jobs.results_against_reference_range, measurements.RESULTS_AGAINST_REFERENCE_RANGE_SQL, False),
    (jobs.analyte_levels_by_covid_status, measurements.ANALYTE_LEVELS_BY_COVID_STATUS_SQL, False),
    (jobs.access_log_validation, mutations.ACCESS_LOG_VALIDATION_SQL, False),
    (jobs.patient_erasure, mutations.PATIENT_ERASURE_SQL, False),
    (jobs.covid_exam_subset, A.COVID_EXAM_SUBSET_SQL, False),
    (jobs.inpatient_records_from_layout, A.INPATIENT_RECORDS_SQL, False),
    (jobs.positives_by_age_from_layout, A.POSITIVES_BY_AGE_SQL, False),
    (jobs.stream_exam_classification, A.CLASSIFY_RESULTS_SQL, False),
    (jobs.stream_positives_by_month, A.EXAM_TREND_MONTHLY_SQL, False),
    (jobs.stream_daily_exams_with_lateness, A.DAILY_EXAMS_WITH_LATENESS_SQL, False),
    (jobs.rejected_secrets, P.REJECTED_SECRETS_SQL, False),
    (jobs.exam_change_validation, FD.EXAM_CHANGE_VALIDATION_SQL, False),
    (jobs.exam_changes_apply, FD.EXAM_CHANGES_APPLY_SQL, False),
    (jobs.strain_cascade, FD.STRAIN_CASCADE_SQL, False),
    (jobs.audit_log_read, A.AUDIT_LOG_READ_SQL, True),
    (jobs.audit_log_summary, A.AUDIT_LOG_SUMMARY_SQL, False),
    (jobs.check_not_null_vaccinations, V.CHECK_NOT_NULL_VACCINATIONS_SQL, False),
    (jobs.check_length_doses, V.CHECK_LENGTH_DOSES_SQL, False),
    (jobs.check_foreign_key_vaccinations, V.CHECK_FOREIGN_KEY_VACCINATIONS_SQL, False),
    (jobs.check_foreign_key_strains, V.CHECK_FOREIGN_KEY_STRAINS_SQL, False),
    (jobs.check_foreign_key_exams, V.CHECK_FOREIGN_KEY_EXAMS_SQL, False),
    (jobs.check_strain_positive, V.CHECK_STRAIN_POSITIVE_SQL, False),
    (jobs.check_primary_key_outcomes, V.CHECK_PRIMARY_KEY_OUTCOMES_SQL, False),
    (jobs.vaccination_batch_validation, V.VACCINATION_BATCH_VALIDATION_SQL, False),
    (jobs.strain_batch_validation, V.STRAIN_BATCH_VALIDATION_SQL, False),
    (jobs.exam_ingest_validation, V.EXAM_INGEST_VALIDATION_SQL, False),
]


DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DATE": "date", "DOUBLE": "double",
              "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp", "TIMESTAMP": "timestamp_ntz",
              "VARCHAR[]": "array<string>"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql, ordered):
    where = tables_dir(data_root, scale)
    got = job(spark, where)
    rel = duck(where).sql(sql)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema.fields] == \
        [(c, DUCK_TYPES.get(str(t), str(t))) for c, t in zip(rel.columns, rel.types)]
    assert_same(got, rel.fetchall(), ordered)
