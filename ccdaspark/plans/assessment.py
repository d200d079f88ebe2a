"""Assessment jobs: from landed documents to features, fired rules, cards and a per-patient summary.

`htn_assessment_run` is the whole job. `assessment_as_of` reproduces it on a past date from what had
landed and happened by then; `recommendation_changes` compares two such dates; and
`incremental_patient_refresh` keeps a written assessment up to date by recomputing only the
patients whose documents changed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccdaspark.corpus import Corpus, materialize
from ccdaspark.operators import cda
from ccdaspark.operators.broadcast import broadcast_if_small
from ccdaspark.plans.extraction import write_clinical_tables, write_ingest
from ccdaspark.sources import keyed, landing
from ccdaspark.sources.sink import publish, read_published, write_table
from ccdaspark.sources.tables import LANDING, read_table, work_dir

AS_OF = dt.date(2025, 1, 1)
ASSESSMENT_COLUMNS = ["pt_id", "sbp", "dbp", "sbp_goal", "dbp_goal", "at_goal", "rule_count", "rule_codes"]


def run_assessment(corpus: Corpus, out_dir: str) -> DataFrame:
    """Write every output of the assessment for one corpus and return the per-patient summary read back."""
    write_ingest(corpus, out_dir)
    write_clinical_tables(corpus, out_dir)
    # Later steps read the written features and rules instead of recomputing them.
    corpus.features = write_table(corpus.features, os.path.join(out_dir, "patient_features"))
    corpus.recommendations = write_table(corpus.recommendations, os.path.join(out_dir, "recommendations"))
    publish(corpus.card, os.path.join(out_dir, "patient_cards"))
    return write_table(corpus.assessment, os.path.join(out_dir, "assessment"))


def htn_assessment_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole job over the landing table and drug sheet, ages as of 2025-01-01."""
    out_dir = out_dir or work_dir(spark, "htn_assessment_run")
    return run_assessment(Corpus(spark, data_dir, as_of=AS_OF), out_dir)


def assessment_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """The assessment as it would have looked on `as_of`: rows landed before it, readings taken before it."""
    corpus = Corpus(spark, data_dir, as_of=as_of, received_before=as_of, obs_before=as_of)
    return corpus.assessment


def recommendation_changes(spark: SparkSession, data_dir: str, from_date: dt.date = dt.date(2022, 1, 1),
                           to_date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Rules that started ('added') or stopped ('removed') firing per patient between two dates.

    A document that was the same on both dates is parsed once. Both runs' (pt_id, rule_code) pairs are stacked and grouped once;
    a pair seen in only one run is a change. No outer join is needed.
    """
    versions = landing.current_at(read_table(spark, data_dir, LANDING), [from_date, to_date])
    parsed = materialize(cda.parse_documents(versions, extra=("days",)))

    def run(i: int, day: dt.date, side: str) -> DataFrame:
        c = Corpus(spark, data_dir, as_of=day, received_before=day, obs_before=day)
        c.parsed = parsed.where(F.array_contains("days", i)).drop("days")
        return c.recommendations.select("pt_id", "rule_code", F.lit(side).alias("side"))

    both = run(0, from_date, "removed").unionByName(run(1, to_date, "added"))
    return both.groupBy("pt_id", "rule_code").agg(
        F.count(F.lit(1)).alias("n"), F.first("side").alias("change")).where(F.col("n") == 1).select(
        "pt_id", "rule_code", "change")


def patient_card_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish one card per patient and return the newest complete output read back."""
    base = os.path.join(out_dir or work_dir(spark, "patient_card_sink"), "patient_cards")
    publish(Corpus(spark, data_dir, as_of=AS_OF).card, base)
    return read_published(spark, base)


# Incremental refresh ---------------------------------------------------------------------------

STATE_DOCUMENTS = "doc_path string, xml string, received_at timestamp_ntz, source_system string, version_count long"
STATE_PARSED = f"{cda.PARSED}, run long"
STATE_ASSESSMENT = ("pt_id string, run long, sbp double, dbp double, sbp_goal int, dbp_goal int, at_goal boolean, rule_count int, "
                    "rule_codes string")


def _version_id(df: DataFrame):
    """Identity of a document version: its path's kept row, by landing time and text digest."""
    return F.sha2(F.concat_ws("|", F.col("received_at").cast("string"),
                              F.coalesce(F.col("xml"), F.lit("\u0000"))), 256)


def refreshed(spark: SparkSession, state_dir: str) -> DataFrame:
    """The assessment that a refresh state holds."""
    held = keyed.read_keyed(spark, os.path.join(state_dir, "assessment"), STATE_ASSESSMENT)
    return held.where(F.col("rule_count").isNotNull()).select(*ASSESSMENT_COLUMNS)


def refresh_state(spark: SparkSession, state_dir: str, new_rows: DataFrame, drug_sheet_df: DataFrame,
                  as_of: dt.date = AS_OF) -> DataFrame:
    """Merge newly landed rows into a written state and recompute only the affected patients.

    The state folder holds three tables kept current by key (`sources.keyed`): `current`, the texts of the current documents;
    `parsed`, what was read from them, with their patient's id (NULL for rejected ones); and `assessment`. A document is changed
    when its kept version differs after the merge; affected patients are the old and new owners of changed documents. They are
    recomputed from all their current documents. Patients left without an accepted document disappear. Each version is parsed
    once, when it becomes current: the patients' other documents are taken from `parsed`. Only the buckets of the
    documents and patients concerned are written; all other files stay.

    The small sides (touched paths, changed paths, affected patients) are broadcast after a size check and fall back to shuffle joins.

    Rows that change no document, such as none at all or a batch merged before, write nothing. After a run that
    stopped part way, the same rows have to be merged again. The current documents are written last, so
    that run finds the same changes and completes the rest.
    """
    documents, charts, assessed = (os.path.join(state_dir, t) for t in ("current", "parsed", "assessment"))
    run = keyed.next_update(spark, documents)

    touched = broadcast_if_small(new_rows.select("doc_path").distinct())
    near = keyed.read_keyed(spark, documents, STATE_DOCUMENTS, only=keyed.touched_buckets(new_rows, "doc_path"))
    old = near.join(touched, "doc_path", "left_semi")
    merged = materialize(landing.merge_current(old, new_rows), "merged_current")
    old_ids = old.select("doc_path", _version_id(old).alias("old_v"))
    changed = merged.join(old_ids, "doc_path", "left").where(
        F.col("old_v").isNull() | (F.col("old_v") != _version_id(merged))).drop("old_v")
    parsed = materialize(cda.parse_documents(changed), "changed_parsed")
    if parsed.isEmpty():
        return refreshed(spark, state_dir)

    changed_paths = broadcast_if_small(parsed.select("doc_path"))
    held = keyed.read_keyed(spark, charts, STATE_PARSED, before=run).drop("run")
    owners = held.join(changed_paths, "doc_path", "left_semi").select("pt_id").unionByName(parsed.select("pt_id"))
    affected = broadcast_if_small(owners.where(F.col("pt_id").isNotNull()).distinct())
    others = held.join(changed_paths, "doc_path", "left_anti").join(affected, "pt_id", "left_semi")
    redo = Corpus(spark, drug_sheet_df=drug_sheet_df, as_of=as_of)
    redo.parsed = parsed.unionByName(materialize(others, "other_parsed"))
    numbered = F.lit(run).cast("long")
    theirs = materialize(affected.join(redo.assessment, "pt_id", "left").withColumn("run", numbered), "redone")

    keyed.upsert(theirs, assessed, STATE_ASSESSMENT, "pt_id", ["run"], run)
    keyed.upsert(parsed.withColumn("run", numbered), charts, STATE_PARSED, "doc_path", ["run"], run)
    keyed.upsert(merged, documents, STATE_DOCUMENTS, "doc_path", ["received_at", "xml", "source_system"], run)
    return refreshed(spark, state_dir)


def initial_state(spark: SparkSession, state_dir: str, landed: DataFrame, drug_sheet_df: DataFrame,
                  as_of: dt.date = AS_OF) -> DataFrame:
    """Build the refresh state from a full assessment of `landed`."""
    return refresh_state(spark, state_dir, landed, drug_sheet_df, as_of)


def incremental_patient_refresh(spark: SparkSession, data_dir: str,
                                cutoff: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Assess rows landed before `cutoff`, then merge the later rows by incremental refresh."""
    state_dir = work_dir(spark, "incremental_patient_refresh")
    landed = read_table(spark, data_dir, LANDING)
    sheet = read_table(spark, data_dir, "drug_class_sheet")
    limit = F.lit(cutoff).cast("timestamp_ntz")
    initial_state(spark, state_dir, landed.where(F.col("received_at") < limit), sheet)
    return refresh_state(spark, state_dir, landed.where(F.col("received_at") >= limit), sheet)
