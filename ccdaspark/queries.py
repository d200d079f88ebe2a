"""Named queries: each takes a SparkSession and the folder holding the input tables and returns a DataFrame.

The input folder holds `ccda_documents`, `drug_class_sheet` and `section_titles` as Parquet. Every
query reads the landing table (and the drug sheet or title list where it needs them) and derives
everything else with Spark; see the operator modules for what each step does.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccdaspark.corpus import Corpus, materialize
from ccdaspark.functions.values import bp_value
from ccdaspark.operators import (care, cda, clinical, follow_up, guideline, identity, pages, patients, population, reports,
                                 sections, titles, vitals)
from ccdaspark.sources import drug_sheet
from ccdaspark.sources.tables import discard, stored, work_dir


# Landing and ingest -----------------------------------------------------------------------------

def document_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed path: the newest version, with how many versions landed."""
    return Corpus(spark, data_dir).current


def _accepted_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted current documents from a header-only parse (ids, header time, section tree)."""
    checked = cda.ingest_documents(Corpus(spark, data_dir).current)
    return checked.where(F.col("reason").isNull()).select(
        "doc_path", "pt_id", "source_system", "received_at", "effective_ts", "section_count")


def _accepted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted current documents with their patient element, from a parse without narrative tables."""
    checked = cda.ingest_documents(Corpus(spark, data_dir).current, with_patient=True)
    return checked.where(F.col("reason").isNull())


def document_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents that cannot be used, each with the reason."""
    checked = cda.ingest_documents(Corpus(spark, data_dir).current)
    return checked.where(F.col("reason").isNotNull()).select("doc_path", "source_system", "received_at", "reason")


def demographics_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.demographics_extract(_accepted_patients(spark, data_dir))


# Sections ------------------------------------------------------------------------------------

def section_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).section_catalog


def section_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).section_headers


def section_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).section_cells


def section_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).section_rows


def section_select(spark: SparkSession, data_dir: str, title: str = "Vital Signs") -> DataFrame:
    return sections.section_select(Corpus(spark, data_dir).accepted, title)


def section_table(spark: SparkSession, data_dir: str, title: str = "Encounters") -> DataFrame:
    return sections.section_table(Corpus(spark, data_dir).accepted, title)


def empty_cell_fill(spark: SparkSession, data_dir: str, fill: str | None = "NA") -> DataFrame:
    return sections.empty_cell_fill(Corpus(spark, data_dir).section_rows, fill)


# Clinical tables -------------------------------------------------------------------------------

def encounters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).encounters


def problems_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).problems


def vitals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).vitals


def results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).results


def medications_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).medications


# Vital signs ---------------------------------------------------------------------------------

def vital_value_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.vital_value_parse(Corpus(spark, data_dir).vitals)


def bp_readings(spark: SparkSession, data_dir: str, pattern: str = "BP") -> DataFrame:
    return vitals.bp_readings(Corpus(spark, data_dir).vitals, pattern)


def bp_pivot(spark: SparkSession, data_dir: str, fill: float = 0.0) -> DataFrame:
    return vitals.bp_pivot(Corpus(spark, data_dir).bp_readings, fill)


def bmi_pivot(spark: SparkSession, data_dir: str, fill: float = 0.0) -> DataFrame:
    return vitals.bmi_pivot(Corpus(spark, data_dir).vitals, fill)


def latest_bp(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).latest_bp


def latest_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).latest_bmi


def bp_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).bp_history


def bp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).bp_range


def patient_bp_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.patient_bp_change(Corpus(spark, data_dir).bp_pivot_full)


def bp_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.bp_monthly_trend(Corpus(spark, data_dir).bp_pivot_full)


def vital_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.vital_parse_failures(Corpus(spark, data_dir).vitals)


# Drug sheet --------------------------------------------------------------------------------

def drug_class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).drug_table


def drug_terms(spark: SparkSession, data_dir: str, drug_class: str | None = None) -> DataFrame:
    return drug_sheet.drug_terms(Corpus(spark, data_dir).drug_table, drug_class)


def diuretic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_sheet.diuretic_terms(Corpus(spark, data_dir).drug_table)


# Patients ------------------------------------------------------------------------------------

def patient_demographics(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    return patients.patient_demographics(patients.demographics_extract(_accepted_patients(spark, data_dir)), as_of)


def patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = patients.demographics_extract(_accepted_patients(spark, data_dir))
    return patients.patient_profile(patients.patient_demographics(extract))


def condition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).condition_flags


def medication_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).medication_flag


def medication_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).medication_use


def patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).features


def patient_record(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return patients.patient_record(c.accepted, c.encounters, c.problems, c.vitals, c.results, c.medications)


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = materialize(_accepted_patients(spark, data_dir).select("doc_path", "pt_id", "demo"), "accepted_patients")
    return identity.patient_identity_clusters(patients.patient_ids(docs), patients.demographics_extract(docs))


def latest_result_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.latest_result_per_test(Corpus(spark, data_dir).results)


def unmatched_medication_names(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return population.unmatched_medication_names(c.medications, c.drug_table)


def encounter_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.encounter_volume_monthly(Corpus(spark, data_dir).encounters)


# Guideline ------------------------------------------------------------------------------------

def bp_goal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).goal_status


def goal_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).rule_group("goal_advisories")


def undiagnosed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).rule_group("undiagnosed_staging")


def diagnosed_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).rule_group("diagnosed_follow_up")


def intensify_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).rule_group("intensify_therapy")


def initiate_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).rule_group("initiate_therapy")


def treatment_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return guideline.treatment_route(Corpus(spark, data_dir).assessed)


def untreated_hypertensives(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return population.untreated_hypertensives(c.assessed, c.documents)


# Population -----------------------------------------------------------------------------------

def rule_fire_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.rule_fire_counts(Corpus(spark, data_dir).assessed)


def comorbidity_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.comorbidity_prevalence(Corpus(spark, data_dir).condition_flags)


def bp_control_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return population.bp_control_by_group(c.assessed, c.demographics)


def approx_bp_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return population.approx_bp_percentiles(c.latest_bp, c.demographics)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.approx_distinct_patients(_accepted_headers(spark, data_dir))


def antihypertensive_class_use(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return population.antihypertensive_class_use(c.medications, c.drug_table)


# Card --------------------------------------------------------------------------------------------

def comorbidity_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).comorbidities


def current_antihypertensives(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).antihypertensives


def bp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).bp_summary


def patient_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).card


def patient_card_text(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return reports.patient_card_text(c.card, guideline.rule_catalog(spark))


# Further reports ---------------------------------------------------------------------------------

def bmi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient with two or more BMI readings, the change from the first to the latest."""
    return vitals.patient_bmi_change(Corpus(spark, data_dir).bmi_pivot_full)


def medication_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medication names whose RxNorm codes differ across a patient's rows, to find coding drift."""
    return population.medication_code_conflicts(Corpus(spark, data_dir).medications)


def results_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest laboratory results outside the reference range their own table gives."""
    return population.results_out_of_range(clinical.results_with_range(Corpus(spark, data_dir).accepted))


# A patient's course ------------------------------------------------------------------------------

def _dated_medications(c: Corpus) -> DataFrame:
    return clinical.medications_table(c.accepted, clinical.ROLE_TITLES["medications"], "effective_ts")


def encounter_gaps(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Per patient, the longest gap between encounters and whether a blood-pressure check is overdue."""
    c = Corpus(spark, data_dir)
    return follow_up.encounter_gaps(c.patient_ids, c.encounters, c.latest_bp, as_of)


def medication_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antihypertensives started or stopped between medication lists, with the blood pressure before and after."""
    c = Corpus(spark, data_dir)
    return follow_up.medication_changes(_dated_medications(c), drug_sheet.drug_names(c.drug_table), vitals.complete_readings(c.bp_pivot_full))


def resistant_hypertension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose hypertension resists three antihypertensives, or needs four, for specialist review."""
    c = Corpus(spark, data_dir)
    return follow_up.resistant_hypertension(c.features, c.medications, drug_sheet.drug_names(c.drug_table),
                                            population.latest_result_per_test(c.results))


def section_title_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of documents without the default section titles, per source and month, to notice renamed sections."""
    return titles.section_title_drift(Corpus(spark, data_dir).accepted)


def recheck_adherence(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """For every blood-pressure reading, when the guideline wanted the next one and whether it came in time."""
    c = Corpus(spark, data_dir)
    return care.recheck_adherence(vitals.complete_readings(c.bp_pivot_full), c.condition_flags, c.demographics, as_of)


def drug_class_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug classes that the fired advice asks for, and whether the patient has one, to show the next step."""
    c = Corpus(spark, data_dir)
    return care.drug_class_gaps(c.recommendations, c.medications, c.drug_table)


def time_to_bp_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long diagnosed patients take from their first high reading to control, with and without antihypertensives."""
    c = Corpus(spark, data_dir)
    return care.time_to_bp_control(vitals.complete_readings(c.bp_pivot_full), c.assessed)


def smoking_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, the latest smoking status of the social history."""
    return care.smoking_status(Corpus(spark, data_dir).accepted)


def patient_record_pages(spark: SparkSession, data_dir: str, page_rows: int = 500) -> DataFrame:
    """Each patient's rows of every clinical table, as numbered pages of bounded size."""
    c = Corpus(spark, data_dir)
    return pages.patient_record_pages({name: getattr(c, name) for name in patients.RECORD_PARTS}, page_rows)
