"""One job per named query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds one Parquet file per table (``<name>.parquet``).  Jobs that
write (snapshots, layouts, quarantine tables, stream sinks) write under the
session's shared work folder (see ``sentinela.sources.tables.work_dir``) and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.operators.audit import AccessLog
from sentinela.plans import analyses as A
from sentinela.plans import feeds as FD
from sentinela.plans import contagion, infections, measurements, mutations, risk, vaccination, wards
from sentinela.plans import layout as L
from sentinela.plans import passwords as P
from sentinela.plans import validation as V
from sentinela.sources import schemas, tables
from sentinela.streaming import jobs as ST


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, name)


def _log(spark: SparkSession, tables_dir: str, run: str) -> AccessLog:
    """A log that goes on from the given one, whose folder is only read."""
    return AccessLog.start(_t(spark, tables_dir, "logacesso"), f"{run}/logacesso")


# --- inpatient records -----------------------------------------------------

def inpatient_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward exams with their patient and every outcome of that patient (the fan-out join), no limit."""
    return A.inpatient_records(_t(spark, tables_dir, "exames"), _t(spark, tables_dir, "pacientes"),
                               _t(spark, tables_dir, "desfechos"))


def inpatient_records_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 inpatient records ordered by exam id and outcome columns, NULLs last."""
    return A.inpatient_records_top(_t(spark, tables_dir, "exames"), _t(spark, tables_dir, "pacientes"),
                                   _t(spark, tables_dir, "desfechos"), limit=20)


def inpatient_records_by_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward exams with their patient and the outcomes of the same visit only."""
    return A.inpatient_records_by_visit(_t(spark, tables_dir, "exames"), _t(spark, tables_dir, "pacientes"),
                                        _t(spark, tables_dir, "desfechos"))


# --- positives -------------------------------------------------------------

def positives_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct COVID-positive patients per age in December 2020, all ages."""
    return A.positives_by_age(_t(spark, tables_dir, "pacientes"), _t(spark, tables_dir, "exames"))


def positives_by_age_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 ages with the most positive patients in December 2020, ties by age."""
    return A.positives_by_age_top(_t(spark, tables_dir, "pacientes"), _t(spark, tables_dir, "exames"), limit=20)


def positives_by_age_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct positive patients per collection month (yyyy-MM) and age."""
    return A.positives_by_age_month(_t(spark, tables_dir, "pacientes"), _t(spark, tables_dir, "exames"))


def covid_exam_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows per COVID exam name, names in their original case."""
    return A.covid_exam_counts(_t(spark, tables_dir, "exames"))


def positives_by_exam_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per exam for PCR and serology with the original filter precedence kept."""
    return A.positives_by_exam_literal(_t(spark, tables_dir, "exames"))


def positives_by_exam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients with a positive result for PCR and for serology."""
    return A.positives_by_exam(_t(spark, tables_dir, "exames"))


def positivity_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct positive patients and their percentage for PCR and serology."""
    return A.positivity_rate(_t(spark, tables_dir, "exames"))


def positivity_rate_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same percentage over the literal precedence count."""
    return A.positivity_rate_literal(_t(spark, tables_dir, "exames"))


def positives_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct positive patients per month of the year, years merged, in month order."""
    return A.positives_by_month(_t(spark, tables_dir, "exames"))


def exam_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COVID exam rows and distinct positive patients per calendar month."""
    return A.exam_trend(_t(spark, tables_dir, "exames"), "month")


def exam_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COVID exam rows and distinct positive patients per week starting Monday."""
    return A.exam_trend(_t(spark, tables_dir, "exames"), "week")


def positives_by_hospital_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct positive patients per hospital of the exam and calendar month."""
    return A.positives_by_hospital_month(_t(spark, tables_dir, "exames"))


def first_positive_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's first positive COVID result: date, exam id, positive rows."""
    return A.first_positive_per_patient(_t(spark, tables_dir, "exames"))


def new_cases_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose first positive result falls in each calendar month."""
    return A.new_cases_by_month(_t(spark, tables_dir, "exames"))


def weekly_positive_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change in distinct positive patients, empty weeks filled."""
    return A.weekly_positive_change(_t(spark, tables_dir, "exames"))


def exam_volume_by_origin_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, COVID rows and positive COVID rows per originating unit and month."""
    return A.exam_volume_by_origin_month(_t(spark, tables_dir, "exames"))


def patient_lab_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient id of the results: rows, visits, COVID and positive rows, date range."""
    return A.patient_lab_summary(_t(spark, tables_dir, "exames"))


def classify_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result flagged as COVID exam or not and positive or not."""
    return A.classify_results(_t(spark, tables_dir, "exames"))


def result_phrase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct COVID result texts with their frequency and the rule's verdict."""
    return A.result_phrase_counts(_t(spark, tables_dir, "exames"))


def result_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay per collection month with late and early arrivals counted."""
    return A.result_arrival_lag(_t(spark, tables_dir, "exames"))


def outcomes_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit outcomes with exact repeated rows removed."""
    return A.outcomes_distinct(_t(spark, tables_dir, "desfechos"))


def positive_patient_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct positive patients per recorded outcome text."""
    return A.positive_patient_outcomes(_t(spark, tables_dir, "exames"), _t(spark, tables_dir, "desfechos"))


def deaths_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive patients and deaths per age at first positive result, with the death share."""
    return A.deaths_by_age(_t(spark, tables_dir, "exames"), _t(spark, tables_dir, "pacientes"),
                           _t(spark, tables_dir, "desfechos"))


def pcr_serology_concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For patients with both a PCR and a serology row, how often the two agree."""
    return A.pcr_serology_concordance(_t(spark, tables_dir, "exames"))


def strains_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams per normalised strain and collection month."""
    return A.strains_by_month(_t(spark, tables_dir, "cepacovid"), _t(spark, tables_dir, "exames"))


def strain_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each normalised strain's share of the sequenced exams of a collection month."""
    return A.strain_share_by_month(_t(spark, tables_dir, "cepacovid"), _t(spark, tables_dir, "exames"))


def vaccination_doses_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vaccinated patient: rows, distinct doses and the sorted vaccine names."""
    return A.vaccination_doses_per_patient(_t(spark, tables_dir, "vacinacaocovid"))


def vaccination_positivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vaccine: vaccinated patients and how many ever had a positive result."""
    return A.vaccination_positivity(_t(spark, tables_dir, "vacinacaocovid"), _t(spark, tables_dir, "exames"))


def approx_positives_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct positive patients per month."""
    return A.approx_positives_by_month(_t(spark, tables_dir, "exames"))


def approx_patients_per_exam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct patients per exam name."""
    return A.approx_patients_per_exam(_t(spark, tables_dir, "exames"))


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of arrival delay per month."""
    return A.approx_arrival_lag_quantiles(_t(spark, tables_dir, "exames"))


def retest_after_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exam name of a negative result: patients with a positive result within 14 days after it."""
    return A.retest_after_negative(_t(spark, tables_dir, "exames"))


def length_of_stay_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from visit to outcome per normalised outcome and visit type."""
    return A.length_of_stay_by_outcome(_t(spark, tables_dir, "desfechos"))


def positives_by_sex_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct positive patients per normalised sex and calendar month."""
    return A.positives_by_sex_month(_t(spark, tables_dir, "pacientes"), _t(spark, tables_dir, "exames"))


def positives_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct positive patients per normalised patient state and calendar month."""
    return A.positives_by_state_month(_t(spark, tables_dir, "pacientes"), _t(spark, tables_dir, "exames"))


# --- course of infections, stays, vaccines, measurements --------------------

def infection_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive results grouped into episodes per patient; a pause of over 90 days starts a new one."""
    return infections.infection_episodes(_t(spark, tables_dir, "exames"))


def survival_after_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of positive patients still alive by days since their first positive result (Kaplan-Meier)."""
    return infections.survival_after_positive(_t(spark, tables_dir, "exames"), _t(spark, tables_dir, "desfechos"))


def serology_after_pcr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often serology confirms a PCR-proven infection, by whole weeks since the PCR."""
    return infections.serology_after_pcr(_t(spark, tables_dir, "exames"))


def daily_inpatient_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inpatients present, admitted and discharged per hospital on every day."""
    return wards.daily_inpatient_census(_t(spark, tables_dir, "desfechos"))


def hospital_onset_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose first positive result came 14 days or more into an inpatient stay."""
    return wards.hospital_onset_cases(_t(spark, tables_dir, "exames"), _t(spark, tables_dir, "desfechos"))


def readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of discharged inpatients back within 30 days, per month and COVID status."""
    return wards.readmissions(_t(spark, tables_dir, "desfechos"), _t(spark, tables_dir, "exames"))


def inpatient_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inpatients who shared a ward with a positive patient while that patient was infectious."""
    return contagion.inpatient_contacts(_t(spark, tables_dir, "exames"), _t(spark, tables_dir, "desfechos"))


def hospital_outbreaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive patients connected, directly or through others, by days on the same ward."""
    return contagion.hospital_outbreaks(_t(spark, tables_dir, "exames"), _t(spark, tables_dir, "desfechos"))


def covid_risk_from_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a tested patient is COVID-positive, estimated from routine laboratory values."""
    return risk.covid_risk_from_labs(_t(spark, tables_dir, "exames"))


def positives_after_vaccination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every positive result of a vaccinated patient with the last dose before it and the days since."""
    return vaccination.positives_after_vaccination(_t(spark, tables_dir, "exames"),
                                                   _t(spark, tables_dir, "vacinacaocovid_datada"))


def incidence_by_vaccination_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rate of first infections among vaccinated and unvaccinated patients."""
    return vaccination.incidence_by_vaccination_status(_t(spark, tables_dir, "exames"), _t(spark, tables_dir, "pacientes"),
                                                       _t(spark, tables_dir, "vacinacaocovid_datada"))


def results_against_reference_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric results below, within or above the reference range recorded with them."""
    return measurements.results_against_reference_range(_t(spark, tables_dir, "exames"))


def analyte_levels_by_covid_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured level of every analyte for patients who ever tested positive and for all others."""
    return measurements.analyte_levels_by_covid_status(_t(spark, tables_dir, "exames"))


def audit_log_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access log with its fixed-width padding removed, in id order."""
    return A.audit_log_read(_t(spark, tables_dir, "logacesso"))


def audit_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed rows and statements per day, table, operation and author."""
    return A.audit_log_summary(_t(spark, tables_dir, "logacesso"))


# --- constraints -----------------------------------------------------------

def check_not_null_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccination rows with a NULL required column."""
    return V.check_not_null_vaccinations(_t(spark, tables_dir, "vacinacaocovid"))


def check_length_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccination rows whose dose is wider than one character."""
    return V.check_length_doses(_t(spark, tables_dir, "vacinacaocovid"))


def check_foreign_key_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccination rows whose patient does not exist."""
    return V.check_foreign_key_vaccinations(_t(spark, tables_dir, "vacinacaocovid"),
                                            _t(spark, tables_dir, "pacientes"))


def check_foreign_key_strains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strain rows whose exam does not exist."""
    return V.check_foreign_key_strains(_t(spark, tables_dir, "cepacovid"), _t(spark, tables_dir, "exames"))


def check_foreign_key_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab results whose patient is missing from the patients table."""
    return V.check_foreign_key_exams(_t(spark, tables_dir, "exames"), _t(spark, tables_dir, "pacientes"))


def check_strain_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strain rows that do not point to a positive COVID exam."""
    return V.check_strain_positive(_t(spark, tables_dir, "cepacovid"), _t(spark, tables_dir, "exames"))


def check_primary_key_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit-outcome keys that are repeated or incomplete, with row counts."""
    return V.check_primary_key_outcomes(_t(spark, tables_dir, "desfechos"))


def vaccination_batch_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the vaccination batch; append it only if clean; return the violations."""
    batch = _t(spark, tables_dir, "vacinacaocovid")
    violations = V.vaccination_violations(batch, _t(spark, tables_dir, "pacientes"))
    run = tables.new_run_dir(spark, "vaccination_batch_validation")
    return V.validate_and_append(spark, batch, violations, run, "vacinacaocovid", schemas.VACINACAOCOVID)


def strain_batch_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the strain batch; append it only if clean; return the violations."""
    batch = _t(spark, tables_dir, "cepacovid")
    violations = V.strain_violations(batch, _t(spark, tables_dir, "exames"))
    run = tables.new_run_dir(spark, "strain_batch_validation")
    return V.validate_and_append(spark, batch, violations, run, "cepacovid", schemas.CEPACOVID)


def exam_ingest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load results with the declared schema; write clean and quarantined rows; return the violations."""
    run = tables.new_run_dir(spark, "exam_ingest_validation")
    return V.exam_ingest(spark, tables.table_path(tables_dir, "exames"), _t(spark, tables_dir, "pacientes"), run)


# --- passwords -------------------------------------------------------------

def add_password_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patients table with a senha column, NULL where no value exists yet."""
    return P.add_password_column(_t(spark, tables_dir, "pacientes"))


def drop_password_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patients table without senha, written as a new snapshot."""
    run = tables.new_run_dir(spark, "drop_password_column")
    return P.drop_password_column(_t(spark, tables_dir, "pacientes"), f"{run}/pacientes")


def password_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash every patient's derived secret with a fresh salt; store and return the snapshot."""
    run = tables.new_run_dir(spark, "password_backfill")
    return P.backfill_passwords(_t(spark, tables_dir, "pacientes"), run)


def password_rehearsal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rehearse the backfill on a five-row scratch copy, verify, drop the copy."""
    run = tables.new_run_dir(spark, "password_rehearsal")
    return P.rehearse_backfill(spark, _t(spark, tables_dir, "pacientes"), run)


def rejected_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Password attempts whose typed secret is NULL or empty, with the null-value notice."""
    return P.rejected_secrets(_t(spark, tables_dir, "tentativas_senha"))


def password_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed password checked against the stored hash of its patient."""
    return P.verify_passwords(_t(spark, tables_dir, "pacientes"), _t(spark, tables_dir, "tentativas_senha"))


def password_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose stored hash no longer matches their current derived secret."""
    return P.inconsistent_passwords(_t(spark, tables_dir, "pacientes"))


def patient_insert_with_password(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert new patients from the feed, hashing on insert and logging each row."""
    run = tables.new_run_dir(spark, "patient_insert_with_password")
    return P.insert_patients_with_password(spark, _t(spark, tables_dir, "pacientes"),
                                           _t(spark, tables_dir, "pacientes_mudancas"),
                                           _log(spark, tables_dir, run), run)


# --- change feeds ----------------------------------------------------------

def _apply_patients(spark: SparkSession, tables_dir: str, job: str) -> FD.AppliedBatch:
    run = tables.new_run_dir(spark, job)
    return FD.apply_patient_changes(spark, _t(spark, tables_dir, "pacientes"), _t(spark, tables_dir, "pacientes_mudancas"),
                                    _t(spark, tables_dir, "vacinacaocovid"), _log(spark, tables_dir, run), run)


def _apply_exams(spark: SparkSession, tables_dir: str, job: str) -> FD.AppliedBatch:
    run = tables.new_run_dir(spark, job)
    return FD.apply_exam_changes(spark, _t(spark, tables_dir, "exames"), _t(spark, tables_dir, "exames_mudancas"),
                                 _t(spark, tables_dir, "cepacovid"), _log(spark, tables_dir, run), run)


def _patient_verdicts(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    return FD.patient_event_verdicts(spark, _t(spark, tables_dir, "pacientes"), _t(spark, tables_dir, "pacientes_mudancas"), run)[0]


def _exam_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.exam_event_verdicts(_t(spark, tables_dir, "exames"), _t(spark, tables_dir, "exames_mudancas"))


def patient_changes_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the patient feed and return the new patients table."""
    return _apply_patients(spark, tables_dir, "patient_changes_apply").table


def patient_change_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patient feed events refused, each with its first reason; no table is changed."""
    verdicts = _patient_verdicts(spark, tables_dir, tables.new_run_dir(spark, "patient_change_validation"))
    return verdicts.where(~F.col("aceito")).select("nr_evento", "motivo")


def patient_changes_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log rows for the accepted patient changes."""
    return _apply_patients(spark, tables_dir, "patient_changes_audit_log").log


def vaccination_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccination rows after accepted patient deletions and re-keys."""
    run = tables.new_run_dir(spark, "vaccination_cascade")
    verdicts = tables.write_snapshot(_patient_verdicts(spark, tables_dir, run), f"{run}/eventos")
    return FD.vaccinations_after_patient_changes(_t(spark, tables_dir, "vacinacaocovid"), verdicts, run)


def exam_changes_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the lab-result feed and return the new results table."""
    return _apply_exams(spark, tables_dir, "exam_changes_apply").table


def exam_change_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lab-result feed events refused, each with its first reason; no table is changed."""
    return FD.exam_change_refusals(_exam_verdicts(spark, tables_dir))


def exam_changes_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log rows for the accepted lab-result changes."""
    return _apply_exams(spark, tables_dir, "exam_changes_audit_log").log


def strain_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strain rows left after accepted exam deletions."""
    return FD.strains_after_exam_changes(_t(spark, tables_dir, "cepacovid"), _exam_verdicts(spark, tables_dir))


# --- changes over several tables ---------------------------------------------

def outcome_repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete exact repeats from the visit outcomes; returns the log of the deletion."""
    run = tables.new_run_dir(spark, "outcome_repeats_removed")
    return mutations.remove_repeated_outcomes(_t(spark, tables_dir, "desfechos"), _log(spark, tables_dir, run), run)


def patient_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the patients that the feed asks to delete from all tables; returns the rows removed per patient."""
    run = tables.new_run_dir(spark, "patient_erasure")
    names = ("pacientes_mudancas", "pacientes", "exames", "desfechos", "vacinacaocovid", "cepacovid")
    return mutations.erase_patients(*(_t(spark, tables_dir, n) for n in names), _log(spark, tables_dir, run), run)


def patient_history_rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry patients' changed ids over to their exams and outcomes; returns the ids that changed."""
    run = tables.new_run_dir(spark, "patient_history_rekey")
    names = ("pacientes_mudancas", "pacientes", "exames", "desfechos")
    return mutations.rekey_histories(spark, *(_t(spark, tables_dir, n) for n in names), _log(spark, tables_dir, run), run)


def audited_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change exams, patients and outcomes as three logged batches; returns the whole access log."""
    run = tables.new_run_dir(spark, "audited_mutations")
    names = ("exames_mudancas", "pacientes_mudancas", "exames", "pacientes", "desfechos", "vacinacaocovid", "cepacovid")
    return mutations.audited_mutations(spark, *(_t(spark, tables_dir, n) for n in names), _log(spark, tables_dir, run), run)


def access_log_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log rows that break the log's declared rules, each with the rule."""
    return mutations.access_log_violations(_t(spark, tables_dir, "logacesso"))


# --- flag layout -----------------------------------------------------------

#: Layouts stored by this process: (application, source table, state of its files) -> folder.
_LAYOUTS: dict[tuple[str, str, str], str] = {}


def _layout(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the flag layout; stored on first use and again only after the source files have changed."""
    source = tables.table_path(tables_dir, "exames")
    key = (spark.sparkContext.applicationId, source, tables.files_version(spark, source))
    if key not in _LAYOUTS:
        path = f"{tables.new_run_dir(spark, 'exam_flag_layout')}/exames_por_flag"
        L.exam_flag_layout(_t(spark, tables_dir, "exames"), path)
        _LAYOUTS[key] = path
    return _LAYOUTS[key]


def exam_flag_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the results partitioned by the inpatient and COVID flags; return the stored table."""
    path = f"{tables.new_run_dir(spark, 'exam_flag_layout')}/exames_por_flag"
    return L.exam_flag_layout(_t(spark, tables_dir, "exames"), path)


def inpatient_records_from_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inpatient records answered from the flag layout's inpatient partitions."""
    path = _layout(spark, tables_dir)
    return L.inpatient_records_from_layout(spark, path, _t(spark, tables_dir, "pacientes"),
                                           _t(spark, tables_dir, "desfechos"))


def covid_exam_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All COVID exam rows, read from the flag layout's COVID partitions only."""
    return L.covid_exams(spark, _layout(spark, tables_dir))


def positives_by_age_from_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives by age answered from the flag layout's COVID partitions; equal to ``positives_by_age``."""
    return A.positives_by_age(_t(spark, tables_dir, "pacientes"), L.covid_exams(spark, _layout(spark, tables_dir)))


# --- streams ---------------------------------------------------------------

def _source(tables_dir: str, name: str) -> str:
    return ST.single_file_glob(tables.table_path(tables_dir, name))


def stream_exam_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify results as they arrive into an append-only table."""
    return ST.stream_exam_classification(spark, _source(tables_dir, "exames"),
                                         tables.new_run_dir(spark, "stream_exam_classification"))


def stream_new_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash and store newly arriving patients once per event."""
    return ST.stream_new_patients(spark, _source(tables_dir, "pacientes_mudancas"),
                                  tables.new_run_dir(spark, "stream_new_patients"))


def stream_password_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check password attempts as they arrive."""
    return ST.stream_password_verify(spark, _source(tables_dir, "tentativas_senha"),
                                     _t(spark, tables_dir, "pacientes"),
                                     tables.new_run_dir(spark, "stream_password_verify"))


def stream_daily_exams_with_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily on-time and late counts, late rows diverted to a side table."""
    return ST.stream_daily_exams_with_lateness(spark, _source(tables_dir, "exames"),
                                               tables.new_run_dir(spark, "stream_daily_exams_with_lateness"))


def stream_positives_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running COVID volume and distinct positive patients per month."""
    return ST.stream_positives_by_month(spark, _source(tables_dir, "exames"),
                                        tables.new_run_dir(spark, "stream_positives_by_month"))


def stream_exam_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the results table current from the feed, latest event per exam winning."""
    return ST.stream_exam_upsert(spark, _t(spark, tables_dir, "exames"), _source(tables_dir, "exames_mudancas"),
                                 tables.new_run_dir(spark, "stream_exam_upsert"))


def stream_audited_exam_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply lab-result changes as they arrive with trigger semantics and log them."""
    return ST.stream_audited_exam_changes(spark, _t(spark, tables_dir, "exames"), _t(spark, tables_dir, "logacesso"),
                                          _source(tables_dir, "exames_mudancas"),
                                          tables.new_run_dir(spark, "stream_audited_exam_changes"))
