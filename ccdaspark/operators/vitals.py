"""Vital-sign readings: value parsing, blood-pressure and BMI pivots, latest readings and series.

Pivots are conditional averages grouped by (pt_id, obs_ts), so they run in one shuffle with a
map-side partial aggregate and need no list of pivot values. Per-patient selections (latest
reading, first reading, ranges) are `max_by` / `min_by` aggregates, which also combine map-side:
a patient holding a large share of all documents never gathers its rows into one task before the
final merge of a handful of partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccdaspark.functions.dates import whole_days
from ccdaspark.functions.values import bmi_value, bp_value

SYSTOLIC = "Systolic BP"
DIASTOLIC = "Diastolic BP"
BMI_NAME = "BMI (Body Mass Index)"


def vital_value_parse(vitals: DataFrame) -> DataFrame:
    return vitals.select(
        "doc_path", "table_no", "row_no", "vital_name", "value_text",
        bp_value(F.col("value_text")).alias("bp_value"),
        bmi_value(F.col("value_text")).alias("bmi_value"),
    )


def bp_readings(vitals: DataFrame, pattern: str = "BP") -> DataFrame:
    """Vital rows whose name contains `pattern` (case-sensitive), with the parsed value.

    The value is the blood-pressure reading, or the BMI reading when the pattern is 'BMI'.
    """
    value = bmi_value(F.col("value_text")) if pattern == "BMI" else bp_value(F.col("value_text"))
    return vitals.where(F.col("vital_name").contains(pattern)).select(
        "doc_path", "pt_id", "table_no", "row_no", "vital_name", "obs_ts", value.alias("value"))


def bp_pivot_full(readings: DataFrame, fill: float = 0.0) -> DataFrame:
    """Blood-pressure pivot with the counts of usable systolic and diastolic values behind each mean."""
    sys_v = F.when(F.col("vital_name") == SYSTOLIC, F.col("value"))
    dia_v = F.when(F.col("vital_name") == DIASTOLIC, F.col("value"))
    agg = (
        readings.where(F.col("obs_ts").isNotNull())
        .groupBy("pt_id", "obs_ts")
        .agg(F.avg(sys_v).alias("sbp_mean"), F.avg(dia_v).alias("dbp_mean"),
             F.count(sys_v).alias("n_sbp"), F.count(dia_v).alias("n_dbp"))
    )
    return agg.select(
        "pt_id", "obs_ts",
        F.coalesce("sbp_mean", F.lit(fill).cast("double")).alias("sbp"),
        F.coalesce("dbp_mean", F.lit(fill).cast("double")).alias("dbp"),
        "n_sbp", "n_dbp",
    )


def bp_pivot(readings: DataFrame, fill: float = 0.0) -> DataFrame:
    return bp_pivot_full(readings, fill).select("pt_id", "obs_ts", "sbp", "dbp")


def bmi_pivot_full(vitals: DataFrame, fill: float = 0.0) -> DataFrame:
    rows = vitals.where(F.col("vital_name").contains("BMI") & F.col("obs_ts").isNotNull())
    v = F.when(F.col("vital_name") == BMI_NAME, bmi_value(F.col("value_text")))
    agg = rows.groupBy("pt_id", "obs_ts").agg(F.avg(v).alias("bmi_mean"), F.count(v).alias("n_bmi"))
    return agg.select("pt_id", "obs_ts", F.coalesce("bmi_mean", F.lit(fill).cast("double")).alias("bmi"), "n_bmi")


def bmi_pivot(vitals: DataFrame, fill: float = 0.0) -> DataFrame:
    return bmi_pivot_full(vitals, fill).select("pt_id", "obs_ts", "bmi")


def complete_readings(pivot_full: DataFrame) -> DataFrame:
    """Pivot rows holding at least one real systolic and one real diastolic value (a fill is not a value)."""
    return pivot_full.where((F.col("n_sbp") > 0) & (F.col("n_dbp") > 0)).select("pt_id", "obs_ts", "sbp", "dbp")


def latest_bp(pivot_full: DataFrame) -> DataFrame:
    """The complete reading with the greatest time per patient.

    Times are unique per patient in the pivot, so `max_by` of each value picks one row. Each buffer
    is a fixed-width (value, time) pair, which keeps the aggregate hash-based and map-side.
    """
    return complete_readings(pivot_full).groupBy("pt_id").agg(
        F.max("obs_ts").alias("obs_ts"), F.max_by("sbp", "obs_ts").alias("sbp"), F.max_by("dbp", "obs_ts").alias("dbp"))


def bmi_candidates(bmi_full: DataFrame) -> DataFrame:
    """BMI pivot rows backed by at least one real BMI value (a fill is not a value)."""
    return bmi_full.where(F.col("n_bmi") > 0).select("pt_id", "obs_ts", "bmi")


def latest_bmi(bmi_full: DataFrame) -> DataFrame:
    return bmi_candidates(bmi_full).groupBy("pt_id").agg(
        F.max("obs_ts").alias("obs_ts"), F.max_by("bmi", "obs_ts").alias("bmi"))


def bp_chart(pivot_full: DataFrame) -> DataFrame:
    """Per patient, the complete readings ordered by time and the chart range, in one aggregate.

    `history` holds struct(obs_ts, sbp, dbp, month_label) sorted by time, with a 'yyyy-MM' label;
    `bp_low` is the lowest diastolic minus 20 and `bp_high` the highest systolic plus 20.
    """
    point = F.struct(
        "obs_ts", "sbp", "dbp", F.date_format("obs_ts", "yyyy-MM").alias("month_label"))
    chart = complete_readings(pivot_full).groupBy("pt_id").agg(
        F.sort_array(F.collect_list(point)).alias("history"),
        (F.min("dbp") - 20).alias("bp_low"), (F.max("sbp") + 20).alias("bp_high"))
    return chart.select("pt_id", F.size("history").alias("n_readings"), "history", "bp_low", "bp_high")


def bp_history(pivot_full: DataFrame) -> DataFrame:
    """Each patient's complete readings ordered by time, with a 'yyyy-MM' label for charting."""
    return bp_chart(pivot_full).select("pt_id", "n_readings", "history")


def bp_range(pivot_full: DataFrame) -> DataFrame:
    """Chart range per patient: lowest diastolic minus 20, highest systolic plus 20."""
    return complete_readings(pivot_full).groupBy("pt_id").agg(
        (F.min("dbp") - 20).alias("bp_low"), (F.max("sbp") + 20).alias("bp_high"))


def patient_bp_change(pivot_full: DataFrame) -> DataFrame:
    """Change between the first and the latest complete reading, for patients with at least two."""
    agg = complete_readings(pivot_full).groupBy("pt_id").agg(
        F.min("obs_ts").alias("first_ts"), F.min_by("sbp", "obs_ts").alias("first_sbp"),
        F.min_by("dbp", "obs_ts").alias("first_dbp"),
        F.max("obs_ts").alias("last_ts"), F.max_by("sbp", "obs_ts").alias("last_sbp"),
        F.max_by("dbp", "obs_ts").alias("last_dbp"), F.count(F.lit(1)).alias("n"))
    return agg.where(F.col("n") >= 2).select(
        "pt_id", "first_ts", "first_sbp", "first_dbp", "last_ts", "last_sbp", "last_dbp",
        (F.col("last_sbp") - F.col("first_sbp")).alias("sbp_change"),
        (F.col("last_dbp") - F.col("first_dbp")).alias("dbp_change"),
        whole_days(F.col("first_ts"), F.col("last_ts")).cast("int").alias("days"),
    )


def patient_bmi_change(bmi_full: DataFrame) -> DataFrame:
    """Change between the first and the latest BMI reading, for patients with at least two readings.

    Readings are the BMI pivot rows backed by a real value; times are unique per patient there, so
    `min_by` / `max_by` of each value pick one row, with fixed-width, map-side aggregate buffers.
    """
    agg = bmi_candidates(bmi_full).groupBy("pt_id").agg(
        F.min("obs_ts").alias("first_ts"), F.min_by("bmi", "obs_ts").alias("first_bmi"),
        F.max("obs_ts").alias("last_ts"), F.max_by("bmi", "obs_ts").alias("last_bmi"),
        F.count(F.lit(1)).alias("n_readings"))
    return agg.where(F.col("n_readings") >= 2).select(
        "pt_id", "first_ts", "first_bmi", "last_ts", "last_bmi",
        (F.col("last_bmi") - F.col("first_bmi")).alias("bmi_change"),
        whole_days(F.col("first_ts"), F.col("last_ts")).cast("int").alias("days"), "n_readings")


def bp_monthly_trend(pivot_full: DataFrame) -> DataFrame:
    """Population mean systolic and diastolic pressure per calendar month over complete readings."""
    rows = complete_readings(pivot_full).withColumn("month", F.trunc(F.to_date("obs_ts"), "month"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("pt_id").alias("patients"),
        F.avg("sbp").alias("mean_sbp"), F.avg("dbp").alias("mean_dbp"))


def vital_parse_failures(vitals: DataFrame) -> DataFrame:
    """Per vital name, how many entries have an unreadable date, blood-pressure value or BMI value."""
    parsed = vitals.select(
        "vital_name", "obs_ts", "value_text",
        bp_value(F.col("value_text")).alias("bp"), bmi_value(F.col("value_text")).alias("bmi"))
    return parsed.groupBy("vital_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("obs_ts").isNull(), 1)).alias("bad_date"),
        F.count(F.when(F.col("bp").isNull(), 1)).alias("bad_bp"),
        F.count(F.when(F.col("bmi").isNull(), 1)).alias("bad_bmi"),
        F.min(F.when(F.col("bp").isNull(), F.col("value_text"))).alias("sample_bad_value"),
    )
