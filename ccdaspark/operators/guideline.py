"""Hypertension guideline: blood-pressure goal, goal status and the 31 advice rules.

Rules are an ordered list of (number, code, predicate, advice). They become one projection per
patient: an array with one entry per rule that fires, compacted and exploded with its position as
`seq`. A predicate that is NULL (for example because the patient has no blood-pressure reading)
does not fire. The advice text is a short paraphrase; the codes are the stable interface.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def goal_columns() -> dict[str, Column]:
    """Goal and status terms over the feature columns: 130/80 for age 65 and over or high risk, else 120/80.

    A NULL age counts as under 65. `at_goal` and `stage2` are NULL when the patient has no reading.
    """
    high_risk = F.col("hx_cvd") | F.col("hx_dm") | F.col("hx_ckd")
    older = F.coalesce(F.col("age_years") >= 65, F.lit(False))
    sbp_goal = F.when(older | high_risk, F.lit(130)).otherwise(F.lit(120))
    dbp_goal = F.lit(80)
    return {
        "high_risk": high_risk,
        "sbp_goal": sbp_goal,
        "dbp_goal": dbp_goal,
        "at_goal": (F.col("sbp") < sbp_goal) & (F.col("dbp") < dbp_goal),
        "stage2": ((F.col("sbp") - sbp_goal) >= 20) | ((F.col("dbp") - dbp_goal) >= 10),
    }


def assessment_input(features: DataFrame) -> DataFrame:
    """Features with the goal and status columns added: the one-row-per-patient input of the rules.

    A plain projection of the feature row, so the feature plan is computed once and not joined to itself.
    """
    return features.select("*", *[c.alias(name) for name, c in goal_columns().items()])


def bp_goal_status(assessed: DataFrame) -> DataFrame:
    """Per patient: latest reading, goal, and whether the reading is at goal or at stage 2."""
    return assessed.select("pt_id", "sbp", "dbp", "high_risk", "sbp_goal", "dbp_goal", "at_goal", "stage2")


@dataclass(frozen=True)
class Rule:
    no: int
    code: str
    when: Callable[[dict[str, Column]], Column]
    advice: str


def _terms(c: Callable[[str], Column]) -> dict[str, Column]:
    t = {k: c(k) for k in ["age_years", "sbp", "dbp", "sbp_goal", "dbp_goal", "at_goal", "stage2",
                            "high_risk", "is_black", "on_htn_meds", "on_diuretics", "hx_htn", "hx_ua",
                            "hx_sihd", "hx_mi", "hx_stktia", "hx_cvd", "hx_hf", "hx_hfpef", "hx_dm", "hx_ckd"]}
    t["below_140_90"] = (t["sbp"] < 140) & (t["dbp"] < 90)
    t["below_130_80"] = (t["sbp"] < 130) & (t["dbp"] < 80)
    t["screen"] = ~t["hx_htn"] & ~t["at_goal"]
    t["treat"] = t["hx_htn"] & ~t["at_goal"]
    t["intensify"] = t["treat"] & t["on_htn_meds"]
    t["initiate"] = t["treat"] & ~t["on_htn_meds"]
    t["mild"] = t["initiate"] & ~t["stage2"]
    t["black_no_comorbid"] = t["is_black"] & ~(t["hx_cvd"] | t["hx_hf"] | t["hx_ckd"])
    return t


RULES: list[Rule] = [
    Rule(1, "GOAL_AGE65", lambda t: t["age_years"] >= 65, "Consider a 130/80 goal at age 65 or over."),
    Rule(2, "GOAL_STROKE", lambda t: t["hx_stktia"], "Consider a 130/80 goal after a stroke or TIA."),
    Rule(3, "NODX_LIFESTYLE", lambda t: ~t["hx_htn"] & t["at_goal"], "Encourage a healthy lifestyle."),
    Rule(4, "NODX_RECHECK_1Y", lambda t: ~t["hx_htn"] & t["at_goal"], "Recheck blood pressure in a year."),
    Rule(5, "NODX_ELEVATED", lambda t: t["screen"] & t["below_130_80"],
         "Elevated blood pressure: non-drug therapy, recheck in 3-6 months."),
    Rule(6, "NODX_STAGE1", lambda t: t["screen"] & ~t["below_130_80"] & t["below_140_90"],
         "Possible stage 1 hypertension: drugs and lifestyle, recheck in a month."),
    Rule(7, "NODX_STAGE2", lambda t: t["screen"] & ~t["below_140_90"],
         "Possible stage 2 hypertension: drugs and lifestyle, recheck in a month."),
    Rule(8, "DX_LIFESTYLE", lambda t: t["hx_htn"] & t["at_goal"], "Encourage a healthy lifestyle."),
    Rule(9, "DX_RECHECK_1Y", lambda t: t["hx_htn"] & t["at_goal"], "Recheck blood pressure in a year."),
    Rule(10, "DX_NEAR_RISK_1M", lambda t: t["treat"] & t["below_140_90"] & t["high_risk"],
         "Near goal at high risk: recheck in a month."),
    Rule(11, "DX_NEAR_3_6M", lambda t: t["treat"] & t["below_140_90"] & ~t["high_risk"],
         "Near goal: recheck in 3-6 months."),
    Rule(12, "DX_ABOVE_1M", lambda t: t["treat"] & ~t["below_140_90"], "Above goal: recheck in a month."),
    Rule(13, "DX_NONDRUG", lambda t: t["treat"], "Add non-drug therapy."),
    Rule(14, "INT_ADHERENCE", lambda t: t["intensify"], "Check adherence before changing drugs."),
    Rule(15, "INT_BLACK", lambda t: t["intensify"] & t["is_black"],
         "Thiazide or calcium-channel blocker, tune the dose, then another first-line drug."),
    Rule(16, "INT_CVD", lambda t: t["intensify"] & t["hx_cvd"],
         "Beta blocker or ACE inhibitor/ARB, tune the dose, then CCB, thiazide or MRA."),
    Rule(17, "INT_HF", lambda t: t["intensify"] & t["hx_hf"],
         "Beta blocker, ACE inhibitor/ARB and diuretic, then an MRA."),
    Rule(18, "INT_HFPEF_NO_DIURETIC", lambda t: t["intensify"] & t["hx_hfpef"] & ~t["on_diuretics"],
         "Start a diuretic."),
    Rule(19, "INT_HFPEF_ON_DIURETIC", lambda t: t["intensify"] & t["hx_hfpef"] & t["on_diuretics"],
         "Tune the diuretic dose, then ACE inhibitor/ARB and beta blocker."),
    Rule(20, "INT_CKD", lambda t: t["intensify"] & t["hx_ckd"], "ACE inhibitor/ARB to protect the kidneys."),
    Rule(21, "INT_DM", lambda t: t["intensify"] & t["hx_dm"], "ACE inhibitor/ARB to protect the kidneys."),
    Rule(22, "INT_STAGE2", lambda t: t["intensify"] & ~t["hx_dm"] & t["stage2"],
         "Two drugs, tune the dose, then another first-line drug."),
    Rule(23, "INT_GENERAL", lambda t: t["intensify"] & ~t["hx_dm"] & ~t["stage2"],
         "First-line drugs, tune the dose, then add one."),
    Rule(24, "INI_BLACK", lambda t: t["mild"] & t["black_no_comorbid"], "Start a thiazide or calcium-channel blocker."),
    Rule(25, "INI_BLACK_TWO_DRUGS",
         lambda t: t["mild"] & t["black_no_comorbid"] & ((t["sbp_goal"] <= 130) | (t["dbp_goal"] == 80)),
         "Two drugs may be needed to reach 130/80."),
    Rule(26, "INI_CVD", lambda t: t["mild"] & t["hx_cvd"], "Beta blocker or ACE inhibitor/ARB first."),
    Rule(27, "INI_HF", lambda t: t["mild"] & t["hx_hf"],
         "Beta blocker, ACE inhibitor/ARB and thiazide, tune the dose, then an MRA."),
    Rule(28, "INI_HFPEF", lambda t: t["mild"] & t["hx_hfpef"],
         "Tune diuretics, then ACE inhibitor/ARB and beta blocker."),
    Rule(29, "INI_CKD", lambda t: t["mild"] & t["hx_ckd"], "ACE inhibitor/ARB to protect the kidneys."),
    Rule(30, "INI_DM", lambda t: t["mild"] & t["hx_dm"], "Any first-line drug."),
    Rule(31, "INI_STAGE2", lambda t: t["initiate"] & t["stage2"], "Start two first-line drugs."),
]

# Rule numbers of each guideline branch.
GROUPS = {
    "goal_advisories": (1, 2),
    "undiagnosed_staging": (3, 7),
    "diagnosed_follow_up": (8, 13),
    "intensify_therapy": (14, 23),
    "initiate_therapy": (24, 31),
}


def fired_rules(assessed: DataFrame, rules: list[Rule] = RULES) -> Column:
    """Array of (rule_no, rule_code) structs for every rule that fires, in rule order."""
    t = _terms(F.col)
    entries = [F.when(r.when(t), F.struct(F.lit(r.no).alias("rule_no"), F.lit(r.code).alias("rule_code")))
               for r in rules]
    return F.array_compact(F.array(*entries))


def recommendations(assessed: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Every rule that fires for every patient, numbered per patient from 1 in rule order."""
    return assessed.select("pt_id", F.posexplode(fired_rules(assessed, rules)).alias("i", "r")).select(
        "pt_id", (F.col("i") + 1).cast("int").alias("seq"),
        F.col("r.rule_no").alias("rule_no"), F.col("r.rule_code").alias("rule_code"))


def rule_group(assessed: DataFrame, first: int, last: int) -> DataFrame:
    """The fired rules numbered first..last, one row per patient and rule."""
    subset = [r for r in RULES if first <= r.no <= last]
    return assessed.select("pt_id", F.explode(fired_rules(assessed, subset)).alias("r")).select(
        "pt_id", F.col("r.rule_no").alias("rule_no"), F.col("r.rule_code").alias("rule_code"))


def treatment_route(assessed: DataFrame) -> DataFrame:
    """'intensify', 'initiate' or 'none' per patient."""
    treat = F.coalesce(F.col("hx_htn") & ~F.col("at_goal"), F.lit(False))
    route = F.when(treat & F.col("on_htn_meds"), "intensify").when(treat, "initiate").otherwise("none")
    return assessed.select("pt_id", route.alias("route"))


def rule_catalog(spark) -> DataFrame:
    """The rule list as a small table (number, code, advice)."""
    return spark.createDataFrame([(r.no, r.code, r.advice) for r in RULES],
                                 "rule_no int, rule_code string, advice string")
