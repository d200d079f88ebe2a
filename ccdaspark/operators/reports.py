"""Summary-card content per patient: comorbidity labels, current drugs, blood pressure strings, the card.

The card is one nested row per patient, assembled by left joins on `pt_id` of per-patient results
that are each already one row per patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccdaspark.operators.guideline import fired_rules

# Card label of each history flag, in card order.
FLAG_LABELS = [
    ("hx_htn", "Hypertension"),
    ("hx_ua", "Unstable Angina"),
    ("hx_sihd", "Stable Ischemic Heart Disease"),
    ("hx_mi", "Myocardial Infarction"),
    ("hx_stktia", "Stroke/TIA"),
    ("hx_cvd", "CVD"),
    ("hx_hf", "Heart Failure"),
    ("hx_hfpef", "HFpEF"),
    ("hx_dm", "Diabetes Mellitus"),
    ("hx_ckd", "CKD"),
]

SOCIAL_HISTORY = "None identified pertinent to guideline"
HISTORY_TYPE = "array<struct<obs_ts:timestamp_ntz,sbp:double,dbp:double,month_label:string>>"


def comorbidity_labels() -> Column:
    """Card labels of the true history flags, in card order; empty when none is true."""
    return F.array_compact(F.array(*[F.when(F.col(f), F.lit(label)) for f, label in FLAG_LABELS]))


def comorbidity_list(flags: DataFrame) -> DataFrame:
    return flags.select("pt_id", comorbidity_labels().alias("labels"))


def antihypertensive_lists(flagged: DataFrame) -> DataFrame:
    """Per patient with at least one antihypertensive row, 'name strength' of each, in document and row order."""
    label = F.concat(F.lower("generic_name"), F.lit(" "), F.coalesce("strength", F.lit("")))
    item = F.struct("doc_path", "table_no", "row_no", label.alias("label"))
    return flagged.where("htn_med").groupBy("pt_id").agg(F.sort_array(F.collect_list(item)).alias("items")) \
        .select("pt_id", F.transform("items", lambda x: x["label"]).alias("meds"))


def current_antihypertensives(ids: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per patient, 'name strength' of each antihypertensive row, in document and row order; NULL if none."""
    return ids.join(antihypertensive_lists(flagged), "pt_id", "left")


def bp_text(x: Column) -> Column:
    """A number rounded half up to one decimal, printed without a trailing '.0'."""
    return F.regexp_replace(F.format_string("%.1f", F.round(x, 1)), r"\.0$", "")


def bp_summary_columns() -> dict[str, Column]:
    """Current blood pressure and goal as 'systolic/diastolic' text, over goal-status columns."""
    current = F.when(F.col("sbp").isNotNull() & F.col("dbp").isNotNull(),
                     F.concat(bp_text(F.col("sbp")), F.lit("/"), bp_text(F.col("dbp"))))
    goal = F.concat(F.col("sbp_goal").cast("string"), F.lit("/"), F.col("dbp_goal").cast("string"))
    return {"current_bp": current, "bp_goal": goal}


def bp_summary(status: DataFrame) -> DataFrame:
    return status.select("pt_id", *[c.alias(n) for n, c in bp_summary_columns().items()])


def patient_card(assessed: DataFrame, profile: DataFrame, chart: DataFrame, drugs: DataFrame) -> DataFrame:
    """One card row per patient.

    `assessed` is the one-row-per-patient rule input (features with goal and status), so the
    comorbidity labels, the BP and goal text and the fired rule codes are projections of it. Only
    the heading (demographics), the chart (history and range) and the drug list are joined, each
    already one row per patient.
    """
    base = assessed.select(
        "pt_id",
        comorbidity_labels().alias("comorbidities"),
        *[c.alias(n) for n, c in bp_summary_columns().items()],
        F.transform(fired_rules(assessed), lambda r: r["rule_code"]).alias("recommendations"),
    )
    card = (
        base.join(profile.select("pt_id", "full_name", "age_years", "gender"), "pt_id", "left")
        .join(chart.select("pt_id", "history", "bp_low", "bp_high"), "pt_id", "left")
        .join(drugs.select("pt_id", F.col("meds").alias("antihypertensives")), "pt_id", "left")
    )
    return card.select(
        "pt_id", "full_name", "age_years", "gender",
        F.coalesce("history", F.array().cast(HISTORY_TYPE)).alias("history"),
        "bp_low", "bp_high", F.lit(SOCIAL_HISTORY).alias("social_history"),
        "comorbidities", "antihypertensives", "current_bp", "bp_goal", "recommendations",
    )


def _chart(history: Column, low: Column, high: Column, width: int = 40) -> Column:
    """A text bar chart of the readings: one line per reading, bars scaled between low and high."""
    span = F.greatest(high - low, F.lit(1.0))

    def bar(v: Column) -> Column:
        n = F.greatest(F.least(F.round((v - low) / span * width).cast("int"), F.lit(width)), F.lit(0))
        return F.repeat(F.lit("#"), n)

    def line(p: Column) -> Column:
        return F.concat(p["month_label"], F.lit("  "), F.lpad(bp_text(p["sbp"]), 5, " "), F.lit("/"),
                        F.rpad(bp_text(p["dbp"]), 5, " "), F.lit(" |"), bar(p["sbp"]))

    return F.array_join(F.transform(history, line), "\n")


def patient_card_text(cards: DataFrame, rule_text: DataFrame) -> DataFrame:
    """Each card rendered as a printable page of text panels with a blood-pressure chart."""
    advice = rule_text.select("rule_code", "advice")
    exploded = cards.select("pt_id", F.posexplode_outer("recommendations").alias("i", "rule_code"))
    # A rule catalog of 31 rows is broadcast as a bounded lookup.
    lines = exploded.join(F.broadcast(advice), "rule_code", "left").groupBy("pt_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("rule_code").isNotNull(), F.struct(
            "i", F.concat(F.lit("- "), F.col("rule_code"), F.lit(": "), F.col("advice")).alias("t")))))
        .alias("l")).select("pt_id", F.transform("l", lambda x: x["t"]).alias("advice_lines"))
    c = cards.join(lines, "pt_id", "left")
    heading = F.concat_ws("  |  ", F.coalesce("full_name", F.lit("(no name)")),
                          F.concat(F.lit("Age: "), F.coalesce(F.col("age_years").cast("string"), F.lit("unknown"))),
                          F.concat(F.lit("Sex: "), F.coalesce("gender", F.lit("unknown"))))
    panels = F.concat_ws(
        "\n",
        heading,
        F.lit("=" * 72),
        F.lit("Blood pressure history"),
        F.coalesce(F.when(F.size("history") > 0, _chart(F.col("history"), F.col("bp_low"), F.col("bp_high"))),
                   F.lit("(no complete readings)")),
        F.lit(""),
        F.concat(F.lit("Social history: "), F.col("social_history")),
        F.concat(F.lit("Comorbidities: "), F.coalesce(
            F.when(F.size("comorbidities") > 0, F.array_join("comorbidities", ", ")), F.lit("None"))),
        F.concat(F.lit("Antihypertensives: "), F.coalesce(F.array_join("antihypertensives", ", "), F.lit("None"))),
        F.concat(F.lit("Current BP: "), F.coalesce("current_bp", F.lit("none")),
                 F.lit("   Goal: "), F.col("bp_goal")),
        F.lit(""),
        F.lit("Recommendations"),
        F.coalesce(F.when(F.size("advice_lines") > 0, F.array_join("advice_lines", "\n")), F.lit("(none)")),
        F.lit("-" * 72),
        F.lit("For data analysis only; not validated medical advice."),
    )
    return c.select("pt_id", panels.alias("card_text"))
