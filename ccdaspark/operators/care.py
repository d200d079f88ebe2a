"""Reports on care over time: rechecks, drug classes that the advice asks for, time to control, and smoking status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ccdaspark.functions.text import norm_name, strip_ws
from ccdaspark.operators import guideline
from ccdaspark.operators.broadcast import broadcast_if_small
from ccdaspark.operators.sections import cell, role_rows

# Months until the next reading, by the rule that asks for it.
RECHECK_MONTHS = {
    "NODX_RECHECK_1Y": 12, "DX_RECHECK_1Y": 12, "NODX_ELEVATED": 6, "DX_NEAR_3_6M": 6,
    "NODX_STAGE1": 1, "NODX_STAGE2": 1, "DX_NEAR_RISK_1M": 1, "DX_ABOVE_1M": 1,
}

# Groups of drug classes that a rule asks for; one class of a group is enough.
ASKED_GROUPS = {
    "INT_BLACK": ["thiazide/CCB"],
    "INT_CVD": ["BB/ACEi/ARB"],
    "INT_HF": ["BB", "ACEi/ARB", "diuretic"],
    "INT_HFPEF_NO_DIURETIC": ["diuretic"],
    "INT_HFPEF_ON_DIURETIC": ["BB", "ACEi/ARB"],
    "INT_CKD": ["ACEi/ARB"],
    "INT_DM": ["ACEi/ARB"],
    "INT_GENERAL": ["thiazide/CCB/ACEi/ARB"],
}
CLASS_NAMES = {"BB": "Beta blockers", "CCB": "Calcium channel blockers", "ACEi": "ACE inhibitors", "ARB": "ARBs", "diuretic": "Diuretics"}
THIAZIDES = ["hydrochlorothiazide", "chlorthalidone", "indapamide", "metolazone"]


def _lookup(values: dict):
    return F.create_map(*[F.lit(v) if not isinstance(v, list) else F.array(*map(F.lit, v)) for pair in values.items() for v in pair])


def recheck_adherence(readings: DataFrame, flags: DataFrame, demographics: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """For each complete reading, the rule that sets the next one, its due date, the next reading on a later day, and whether
    that came 'on_time' or 'late'; without one, the recheck is 'missed' if it was due before `as_of`, else 'open'.

    Next readings are found among a patient's days, which are few, however many readings there are.
    """
    day = F.to_date("obs_ts")
    age = F.floor(F.datediff(day, "birth_date") / F.lit(365.0)).cast("int")
    known = readings.join(flags, "pt_id").join(demographics.select("pt_id", "birth_date"), "pt_id", "left")
    judged = guideline.assessment_input(known.withColumn("age_years", age))
    rules = [r for r in guideline.RULES if r.code in RECHECK_MONTHS]
    ruled = judged.select("pt_id", "obs_ts", day.alias("day"), F.get(guideline.fired_rules(judged, rules), 0)["rule_code"].alias("rule_code"))
    days = readings.groupBy("pt_id", day.alias("day")).agg(F.min("obs_ts").alias("first_ts"))
    following = days.select("pt_id", "day", F.lead("first_ts").over(Window.partitionBy("pt_id").orderBy("day")).alias("next_ts"))
    due = ruled.join(following, ["pt_id", "day"]).withColumn("due_date", F.add_months("day", _lookup(RECHECK_MONTHS)[F.col("rule_code")]))
    status = (F.when(F.to_date("next_ts") <= F.col("due_date"), "on_time").when(F.col("next_ts").isNotNull(), "late")
              .when(F.col("due_date") < F.lit(as_of), "missed").otherwise("open"))
    return due.select("pt_id", "obs_ts", "rule_code", "due_date", "next_ts", status.alias("status"))


def class_terms(drug_table: DataFrame) -> DataFrame:
    """Each name in the drug sheet with the short names of the classes it stands for: distinct (term, drug_class)."""
    clean = lambda c: strip_ws(F.substring_index(F.lower(c), "*", 1))
    classes = [F.when(F.col("drug_class") == name, short) for short, name in CLASS_NAMES.items()]
    classes.append(F.when(clean("generic").isin(THIAZIDES), "thiazide"))
    named = drug_table.select(F.array_compact(F.array(*classes)).alias("classes"), F.explode(F.array(clean("generic"), clean("brand"))).alias("term"))
    return named.where("term <> ''").select("term", F.explode("classes").alias("drug_class")).distinct()


def drug_class_gaps(recommendations: DataFrame, medications: DataFrame, drug_table: DataFrame) -> DataFrame:
    """For each fired rule that asks a treated patient for drug classes, each group of them and whether the patient has one."""
    names = medications.select("pt_id", norm_name(F.col("generic_name")).alias("term")).distinct()
    has = names.join(broadcast_if_small(class_terms(drug_table)), "term").groupBy("pt_id").agg(F.collect_set("drug_class").alias("has"))
    asked = recommendations.where(F.col("rule_code").isin(*ASKED_GROUPS)).select(
        "pt_id", "rule_code", F.explode(_lookup(ASKED_GROUPS)[F.col("rule_code")]).alias("drug_group"))
    met = F.coalesce(F.arrays_overlap(F.split("drug_group", "/"), "has"), F.lit(False))
    return asked.join(has, "pt_id", "left").select("pt_id", "rule_code", "drug_group", met.alias("met"))


def time_to_bp_control(readings: DataFrame, assessed: DataFrame) -> DataFrame:
    """Share of diagnosed patients still uncontrolled by days since their first reading off goal, with and without
    antihypertensives (Kaplan-Meier). Patients never seen at goal later leave the count after their last reading.

    Patients are counted by day before days are put in order, so that step sees no more rows than there are days.
    """
    goals = assessed.where("hx_htn").select("pt_id", "on_htn_meds", "sbp_goal", "dbp_goal")
    at_goal = (F.col("sbp") < F.col("sbp_goal")) & (F.col("dbp") < F.col("dbp_goal"))
    days = readings.join(goals, "pt_id").groupBy("pt_id", "on_htn_meds", F.to_date("obs_ts").alias("day")).agg(
        F.bool_or(at_goal).alias("some_at"), F.bool_or(~at_goal).alias("some_off"))
    start = days.where("some_off").groupBy("pt_id").agg(F.min("day").alias("start"))
    after = F.datediff("day", "start")
    course = days.join(start, "pt_id").groupBy("pt_id", "on_htn_meds").agg(
        F.min(F.when(F.col("some_at") & (after > 0), after)).alias("controlled"), F.greatest(F.max(after), F.lit(0)).alias("last"))
    left = course.groupBy("on_htn_meds", F.coalesce("controlled", "last").alias("day")).agg(
        F.count("controlled").alias("controlled"), F.count(F.lit(1)).alias("gone"))
    by_group = Window.partitionBy("on_htn_meds")
    risk = left.withColumn("at_risk", F.sum("gone").over(by_group.orderBy(F.desc("day"))))
    share = F.product(1 - F.col("controlled") / F.col("at_risk")).over(by_group.orderBy("day"))
    return risk.where("controlled > 0").select("on_htn_meds", "day", "at_risk", "controlled", share.alias("uncontrolled_share"))


def smoking_status(docs: DataFrame) -> DataFrame:
    """Per patient, the smoking status of the latest document that states one, and whether it names a smoker.

    Patients without a stated status have a row with `smoker` false.
    """
    rows = role_rows(docs, "Social History", "effective_ts")
    under = lambda name: cell(F.col("headers"), F.col("cells"), name)
    stated = rows.withColumn("status", under("Description")).where(
        (F.lower(under("Social History Element")) == "smoking status") & F.col("status").isNotNull())
    latest = F.struct("effective_ts", "doc_path", "table_no", "row_no", "status").alias("latest")
    stacked = stated.select("pt_id", latest).unionByName(docs.select("pt_id"), allowMissingColumns=True)
    text = F.lower("status")
    smoker = text.contains("smoker") & ~text.rlike("never|former|nonsmoker|non-smoker")
    return stacked.groupBy("pt_id").agg(F.max("latest").alias("latest")).select(
        "pt_id", "latest.status", F.col("latest.effective_ts").alias("reported_ts")).withColumn("smoker", F.coalesce(smoker, F.lit(False)))
