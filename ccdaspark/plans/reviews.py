"""Jobs for reviewing earlier assessments: what corrected documents changed, and what a person's split charts hide."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ccdaspark.corpus import Corpus, materialize
from ccdaspark.operators import cda, clinical, identity, sections
from ccdaspark.operators.broadcast import broadcast_if_small
from ccdaspark.sources.sink import write_table
from ccdaspark.sources.tables import LANDING, read_table, work_dir

ENTRY = ["pt_id", "title", "headers", "cells"]


def document_versions(landed: DataFrame) -> DataFrame:
    """Usable versions of the paths that landed more than once, numbered from 1; equal texts that follow each other are one.

    Only these paths' texts are shuffled, as all others have a single version.
    """
    again = landed.groupBy("doc_path").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_path")
    usable = cda.document_reasons(landed.join(broadcast_if_small(again), "doc_path", "left_semi")).where(F.col("reason").isNull())
    in_order = Window.partitionBy("doc_path").orderBy("received_at", "xml")
    new = usable.withColumn("new", ~F.col("xml").eqNullSafe(F.lag("xml").over(in_order))).where("new")
    return new.select("doc_path", "xml", "received_at", "source_system", F.row_number().over(in_order).alias("version_no"))


def entry_changes(versions: DataFrame) -> DataFrame:
    """Table rows that occur more or less often in a version than in the one before, with the difference.

    Each row counts for its own version and against the next, so one grouping finds all differences without joining versions.
    """
    parsed = materialize(cda.parse_documents(versions, extra=("version_no",)), "versions")
    counts = sections.section_rows(parsed, "version_no").groupBy("doc_path", "version_no", *ENTRY).agg(F.count(F.lit(1)).alias("n"))
    sides = F.explode(F.array(*[F.struct((F.col("version_no") + step).alias("version_no"), (F.col("n") * sign).alias("n"))
                                for step, sign in ((0, 1), (1, -1))]))
    changes = counts.select("doc_path", *ENTRY, sides.alias("side")).groupBy("doc_path", "side.version_no", *ENTRY).agg(
        F.sum("side.n").alias("count_change")).where("count_change <> 0")
    later = parsed.where("version_no > 1").select("doc_path", "version_no", "received_at")
    return changes.join(later, ["doc_path", "version_no"]).select("doc_path", "version_no", "received_at", *ENTRY, "count_change")


def document_corrections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the audit of what each corrected version changed, row by row, and return it read back."""
    out_dir = out_dir or work_dir(spark, "document_corrections")
    changes = entry_changes(document_versions(read_table(spark, data_dir, LANDING)))
    return write_table(changes, os.path.join(out_dir, "document_corrections"))


def pooled_corpus(corpus: Corpus, clusters: DataFrame) -> Corpus:
    """The same documents with each person's ids replaced by one."""
    moved = broadcast_if_small(clusters.where("pt_id <> cluster_id").select("pt_id", "cluster_id"))
    pooled = Corpus(corpus.spark, corpus.data_dir, landed=corpus.landed, drug_sheet_df=corpus.drug_sheet, as_of=corpus.as_of)
    pooled.parsed = corpus.parsed.join(moved, "pt_id", "left").withColumn("pt_id", F.coalesce("cluster_id", "pt_id")).drop("cluster_id")
    return pooled


def identity_merge_impact(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Assess people with several patient ids on their pooled charts; return the rules that an id gains or loses by it.

    The pooled assessment of all people is written as the table `pooled_assessment`.
    """
    own = Corpus(spark, data_dir, as_of=as_of, titles=[clinical.ROLE_TITLES[role] for role in ("problems", "vitals", "medications")])
    clusters = materialize(identity.patient_identity_clusters(own.patient_ids, own.demographics_extract), "clusters")
    pooled = pooled_corpus(own, clusters)
    write_table(pooled.assessment, os.path.join(out_dir or work_dir(spark, "identity_merge_impact"), "pooled_assessment"))
    several = clusters.where("cluster_size > 1").select("pt_id", "cluster_id")
    alone = own.recommendations.join(several, "pt_id").select("cluster_id", "pt_id", "rule_code", F.lit("lost").alias("change"))
    together = pooled.recommendations.withColumnRenamed("pt_id", "cluster_id").join(several, "cluster_id").select(
        "cluster_id", "pt_id", "rule_code", F.lit("gained").alias("change"))
    return alone.unionByName(together).groupBy("cluster_id", "pt_id", "rule_code").agg(
        F.count(F.lit(1)).alias("runs"), F.first("change").alias("change")).where("runs = 1").drop("runs")
