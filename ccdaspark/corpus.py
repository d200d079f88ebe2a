"""A corpus of landed documents and every table derived from it, built lazily and at most once.

`Corpus` wires the operators together. Each derived DataFrame is memoized, so a query that uses,
say, problems and medications reuses one parsed-document DataFrame. The parsed documents are
materialized once (written as Parquet under the session's shared checkpoint folder when one is
set, otherwise persisted): Catalyst copies an aliased `from_xml` into filters pushed below it, and
without the barrier every branch of a query would parse every document again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccdaspark.operators import cda, clinical, guideline, patients, reports, sections, vitals
from ccdaspark.sources import drug_sheet, landing
from ccdaspark.sources.tables import DRUG_SHEET, LANDING, SECTION_TITLES, checkpoint_root, read_table, work_dir


def materialize(df: DataFrame, name: str = "parsed") -> DataFrame:
    """Compute `df` once and return a DataFrame over the result.

    With a shared checkpoint folder (`spark.checkpoint.dir`), the result is written there as a Parquet
    table and read back: lineage is cut, so a lost executor never re-parses documents, and every later
    branch reads only the columns it needs (a checkpointed RDD is always read whole). Without one,
    the result is persisted in memory and on disk.
    """
    spark = df.sparkSession
    if checkpoint_root(spark):
        path = work_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


class Corpus:
    """Derived tables of one landing table.

    `received_before` keeps only rows landed before that midnight, and `obs_before` drops readings
    at or after it, to reproduce an assessment as it would have looked on a past date. `as_of` is the
    date ages are computed at. `titles` names the sections whose tables a job uses, where it does not need all: the
    tables of other sections are then left out.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, *,
                 landed: DataFrame | None = None, drug_sheet_df: DataFrame | None = None,
                 as_of: dt.date = patients.DEFAULT_AS_OF, received_before: dt.date | None = None,
                 obs_before: dt.date | None = None, titles: Sequence[str] | None = None,
                 reuse: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self._landed = landed
        self._sheet = drug_sheet_df
        self.as_of = as_of
        self.received_before = received_before
        self.obs_before = obs_before
        self.titles = titles
        self.reuse = reuse

    # Sources -------------------------------------------------------------------------------

    @cached_property
    def landed(self) -> DataFrame:
        df = self._landed if self._landed is not None else read_table(self.spark, self.data_dir, LANDING)
        if self.received_before is not None:
            df = df.where(F.col("received_at") < F.lit(self.received_before).cast("timestamp_ntz"))
        return df

    @cached_property
    def drug_sheet(self) -> DataFrame:
        return self._sheet if self._sheet is not None else read_table(self.spark, self.data_dir, DRUG_SHEET)

    @cached_property
    def section_titles(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, SECTION_TITLES)

    @cached_property
    def drug_table(self) -> DataFrame:
        return drug_sheet.drug_class_table(self.drug_sheet)

    @cached_property
    def current(self) -> DataFrame:
        return landing.document_current(self.landed)

    # Documents -----------------------------------------------------------------------------

    @cached_property
    def parsed(self) -> DataFrame:
        df = cda.parse_documents(self.current, titles=self.titles)
        return materialize(df) if self.reuse else df

    @cached_property
    def accepted(self) -> DataFrame:
        return self.parsed.where(F.col("reason").isNull())

    @cached_property
    def documents(self) -> DataFrame:
        """Accepted documents: doc_path, pt_id, source_system, received_at, effective_ts, section_count."""
        return self.accepted.select("doc_path", "pt_id", "source_system", "received_at", "effective_ts",
                                    "section_count")

    @cached_property
    def rejects(self) -> DataFrame:
        return self.parsed.where(F.col("reason").isNotNull()).select(
            "doc_path", "source_system", "received_at", "reason")

    @cached_property
    def patient_ids(self) -> DataFrame:
        return patients.patient_ids(self.accepted)

    # Sections and clinical tables -------------------------------------------------------------

    @cached_property
    def section_catalog(self) -> DataFrame:
        return sections.section_catalog(self.accepted)

    @cached_property
    def section_headers(self) -> DataFrame:
        return sections.section_headers(self.accepted)

    @cached_property
    def section_cells(self) -> DataFrame:
        return sections.section_cells(self.accepted)

    @cached_property
    def section_rows(self) -> DataFrame:
        return sections.section_rows(self.accepted)

    @cached_property
    def encounters(self) -> DataFrame:
        return clinical.encounters_table(self.accepted)

    @cached_property
    def problems(self) -> DataFrame:
        return clinical.problems_table(self.accepted)

    @cached_property
    def vitals(self) -> DataFrame:
        v = clinical.vitals_table(self.accepted)
        if self.obs_before is not None:
            # Readings at or after the cut-off have not happened yet; undated rows are kept.
            v = v.where(F.col("obs_ts").isNull()
                        | (F.col("obs_ts") < F.lit(self.obs_before).cast("timestamp_ntz")))
        return v

    @cached_property
    def results(self) -> DataFrame:
        return clinical.results_table(self.accepted)

    @cached_property
    def medications(self) -> DataFrame:
        return clinical.medications_table(self.accepted)

    # Readings ------------------------------------------------------------------------------

    @cached_property
    def bp_readings(self) -> DataFrame:
        return vitals.bp_readings(self.vitals)

    @cached_property
    def bp_pivot_full(self) -> DataFrame:
        return vitals.bp_pivot_full(self.bp_readings)

    @cached_property
    def bmi_pivot_full(self) -> DataFrame:
        return vitals.bmi_pivot_full(self.vitals)

    @cached_property
    def latest_bp(self) -> DataFrame:
        return vitals.latest_bp(self.bp_pivot_full)

    @cached_property
    def latest_bmi(self) -> DataFrame:
        return vitals.latest_bmi(self.bmi_pivot_full)

    @cached_property
    def bp_history(self) -> DataFrame:
        return vitals.bp_history(self.bp_pivot_full)

    @cached_property
    def bp_range(self) -> DataFrame:
        return vitals.bp_range(self.bp_pivot_full)

    # Patients ------------------------------------------------------------------------------

    @cached_property
    def demographics_extract(self) -> DataFrame:
        return patients.demographics_extract(self.accepted)

    @cached_property
    def demographics(self) -> DataFrame:
        return patients.patient_demographics(self.demographics_extract, self.as_of)

    @cached_property
    def profile(self) -> DataFrame:
        return patients.patient_profile(self.demographics)

    @cached_property
    def condition_flags(self) -> DataFrame:
        return patients.condition_flags(self.documents, self.problems)

    @cached_property
    def medication_flag(self) -> DataFrame:
        return patients.medication_flag(self.medications, self.drug_table)

    @cached_property
    def medication_use(self) -> DataFrame:
        return patients.medication_use(self.documents, self.medication_flag)

    @cached_property
    def features(self) -> DataFrame:
        return patients.patient_features(self.documents, self.demographics, self.problems, self.medication_flag,
                                         vitals.complete_readings(self.bp_pivot_full),
                                         vitals.bmi_candidates(self.bmi_pivot_full))

    # Guideline -----------------------------------------------------------------------------

    @cached_property
    def assessed(self) -> DataFrame:
        return guideline.assessment_input(self.features)

    @cached_property
    def goal_status(self) -> DataFrame:
        return guideline.bp_goal_status(self.assessed)

    @cached_property
    def recommendations(self) -> DataFrame:
        return guideline.recommendations(self.assessed)

    def rule_group(self, name: str) -> DataFrame:
        first, last = guideline.GROUPS[name]
        return guideline.rule_group(self.assessed, first, last)

    # Card ----------------------------------------------------------------------------------

    @cached_property
    def comorbidities(self) -> DataFrame:
        return reports.comorbidity_list(self.condition_flags)

    @cached_property
    def antihypertensives(self) -> DataFrame:
        return reports.current_antihypertensives(self.patient_ids, self.medication_flag)

    @cached_property
    def bp_summary(self) -> DataFrame:
        return reports.bp_summary(self.goal_status)

    @cached_property
    def card(self) -> DataFrame:
        return reports.patient_card(self.assessed, self.profile, vitals.bp_chart(self.bp_pivot_full),
                                    reports.antihypertensive_lists(self.medication_flag))

    @cached_property
    def assessment(self) -> DataFrame:
        """Per patient: latest reading, goal, and the fired rule codes joined in order (a projection)."""
        fired = guideline.fired_rules(self.assessed)
        return self.assessed.select(
            "pt_id", "sbp", "dbp", "sbp_goal", "dbp_goal", "at_goal",
            F.size(fired).cast("int").alias("rule_count"),
            F.array_join(F.transform(fired, lambda r: r["rule_code"]), ",").alias("rule_codes"),
        )
