"""Reports over a patient's course: gaps between encounters, changes of drugs, and hypertension that resists treatment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ccdaspark.functions.text import norm_name
from ccdaspark.operators.broadcast import broadcast_if_small


def encounter_gaps(patient_ids: DataFrame, encounters: DataFrame, latest_bp: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Per patient, the longest time between two consecutive encounter days (the latest of equal ones), and whether the
    latest blood pressure is over a calendar year old on `as_of`. Patients without encounters or readings have a row too."""
    days = encounters.where(F.col("encounter_ts").isNotNull()).select("pt_id", F.to_date("encounter_ts").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("pt_id").orderBy("day"))
    gap = F.when(F.col("before").isNotNull(), F.struct(F.datediff("day", "before").alias("days"), F.col("day").alias("end"), F.col("before").alias("start")))
    gaps = days.withColumn("before", before).groupBy("pt_id").agg(
        F.count(F.lit(1)).alias("encounter_days"), F.max(gap).alias("gap"), F.max("day").alias("last_encounter"))
    readings = latest_bp.select("pt_id", F.col("obs_ts").alias("last_bp_ts"))
    year_ago = F.add_months(F.lit(as_of), -12)
    return patient_ids.select("pt_id").join(gaps, "pt_id", "left").join(readings, "pt_id", "left").select(
        "pt_id", F.coalesce("encounter_days", F.lit(0)).alias("encounter_days"), F.col("gap.days").alias("longest_gap_days"),
        F.col("gap.start").alias("gap_start"), F.col("gap.end").alias("gap_end"), "last_encounter", "last_bp_ts",
        (F.col("last_bp_ts").isNull() | (F.to_date("last_bp_ts") < year_ago)).alias("bp_overdue"))


def named_drugs(meds: DataFrame, names: DataFrame, *keep: str) -> DataFrame:
    """Distinct (pt_id, *keep, drug) of medication rows that name a drug of the sheet, by either of its names."""
    terms = meds.select("pt_id", *keep, norm_name(F.col("generic_name")).alias("term")).distinct()
    return terms.join(broadcast_if_small(names), "term").select("pt_id", *keep, "drug").distinct()


def drug_changes(meds: DataFrame, names: DataFrame) -> DataFrame:
    """Drugs that differ between a patient's successive medication lists: pt_id, change_ts, drug, change.

    A list is what all documents of one time name. Each listed drug is compared with its own previous and next listing: if
    these aren't the patient's previous and next list, it started or stopped in between.
    """
    dated = meds.where(F.col("effective_ts").isNotNull())
    own = Window.partitionBy("pt_id").orderBy("effective_ts")
    lists = dated.select("pt_id", "effective_ts").distinct().select(
        "pt_id", "effective_ts", F.lag("effective_ts").over(own).alias("list_before"), F.lead("effective_ts").over(own).alias("list_after"))
    same = Window.partitionBy("pt_id", "drug").orderBy("effective_ts")
    listed = named_drugs(dated, names, "effective_ts").join(lists, ["pt_id", "effective_ts"]).select(
        "*", F.lag("effective_ts").over(same).alias("drug_before"), F.lead("effective_ts").over(same).alias("drug_after"))
    started = F.col("list_before").isNotNull() & ~F.col("drug_before").eqNullSafe(F.col("list_before"))
    stopped = F.col("list_after").isNotNull() & ~F.col("drug_after").eqNullSafe(F.col("list_after"))
    change = lambda when, ts, name: F.when(when, F.struct(F.col(ts).alias("change_ts"), F.lit(name).alias("change")))
    changes = F.array_compact(F.array(change(started, "effective_ts", "started"), change(stopped, "list_after", "stopped")))
    return listed.select("pt_id", "drug", F.explode(changes).alias("c")).select("pt_id", "c.change_ts", "drug", "c.change")


def medication_changes(meds: DataFrame, names: DataFrame, readings: DataFrame) -> DataFrame:
    """Each change of a drug with the last complete reading up to that day and the first after it.

    Readings and changes are stacked and ordered by day, changes after the readings of their day. A running value then carries the
    last reading forwards, and the next one backwards, in one pass each, so no reading is joined to more than it decides.
    """
    changes = drug_changes(meds, names)
    days = changes.select("pt_id", F.to_date("change_ts").alias("day")).distinct()
    reading = F.struct("obs_ts", "sbp", "dbp")
    line = readings.select("pt_id", F.to_date("obs_ts").alias("day"), F.col("obs_ts").alias("at"), reading.alias("reading")).unionByName(
        days.select("pt_id", "day", F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(None).cast("struct<obs_ts: timestamp_ntz, sbp: double, dbp: double>")
                    .alias("reading")))
    forwards = Window.partitionBy("pt_id").orderBy("day", F.col("at").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    backwards = Window.partitionBy("pt_id").orderBy(F.desc("day"), F.col("at").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    around = line.select("pt_id", "day", "reading", F.last("reading", True).over(forwards).alias("b"), F.last("reading", True).over(backwards).alias("a")) \
        .where(F.col("reading").isNull())
    return changes.withColumn("day", F.to_date("change_ts")).join(around, ["pt_id", "day"]).select(
        "pt_id", "change_ts", "drug", "change", F.col("b.obs_ts").alias("before_ts"), F.col("b.sbp").alias("sbp_before"), F.col("b.dbp").alias("dbp_before"),
        F.col("a.obs_ts").alias("after_ts"), F.col("a.sbp").alias("sbp_after"), F.col("a.dbp").alias("dbp_after"))


def resistant_hypertension(features: DataFrame, meds: DataFrame, names: DataFrame, latest_results: DataFrame) -> DataFrame:
    """Diagnosed patients above 130/80 on three or more antihypertensives, or below 130 only with four or more.

    A drug listed by its brand and its generic name counts once. `egfr` is the latest kidney function.
    """
    drugs = named_drugs(meds, names).groupBy("pt_id").agg(F.array_sort(F.collect_set("drug")).alias("drugs"))
    n = F.size("drugs")
    reason = (F.when(((F.col("sbp") > 130) | (F.col("dbp") > 80)) & (n >= 3), "uncontrolled")
              .when((F.col("sbp") < 130) & (n >= 4), "four_drugs"))
    egfr = latest_results.where("test = 'eGFR'").select("pt_id", F.col("value_num").alias("egfr"))
    known = features.where(F.col("hx_htn") & F.col("sbp").isNotNull())
    return (known.join(drugs, "pt_id").withColumn("reason", reason).where(F.col("reason").isNotNull()).join(egfr, "pt_id", "left")
            .select("pt_id", "reason", "drugs", "sbp", "dbp", "on_diuretics", "bmi", "egfr"))
