"""Population views over per-patient results: rule and flag counts, control rates, percentiles, volumes.

All of these are grouped aggregates over one-row-per-patient inputs or over clinical rows, computed
with partial (map-side) aggregation. Scalars such as a population size are single numbers computed
with one small job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccdaspark.functions.text import norm_name, strip_ws
from ccdaspark.operators.broadcast import broadcast_if_small
from ccdaspark.operators.guideline import RULES, fired_rules
from ccdaspark.operators.patients import FLAG_COLUMNS
from ccdaspark.sources.drug_sheet import drug_terms


def age_group(age_years: Column) -> Column:
    return F.when(age_years.isNull(), "unknown").when(age_years >= 65, "65 and over").otherwise("under 65")


def rule_fire_counts(assessed: DataFrame) -> DataFrame:
    """Patients per rule for all 31 rules (0 when a rule never fires), and their share of all patients.

    `assessed` has one row per patient, so one global aggregate counts the population and, per rule,
    the patients whose fired-rule array holds it; the one-row result is unpivoted to a row per rule.
    No shuffle by patient and no driver-side count are needed.
    """
    codes = F.transform(fired_rules(assessed), lambda r: r["rule_no"])
    per_rule = [F.count_if(F.array_contains(F.col("codes"), F.lit(r.no))).alias(f"r{r.no}") for r in RULES]
    totals = assessed.select(codes.alias("codes")).agg(F.count(F.lit(1)).alias("population"), *per_rule)
    long = totals.unpivot("population", [f"r{r.no}" for r in RULES], "rule_key", "patients")
    # The rule list has 31 rows, a fixed bound, so it is joined as a broadcast.
    rules = assessed.sparkSession.createDataFrame(
        [(f"r{r.no}", r.no, r.code) for r in RULES], "rule_key string, rule_no int, rule_code string")
    out = long.join(F.broadcast(rules), "rule_key")
    share = F.when(F.col("population") > 0, F.col("patients") / F.col("population"))
    return out.select("rule_no", "rule_code", F.col("patients").cast("bigint").alias("patients"),
                      share.cast("double").alias("share"))


def comorbidity_prevalence(flags: DataFrame) -> DataFrame:
    """Patients carrying each history flag, and their share of all patients."""
    long = flags.unpivot("pt_id", FLAG_COLUMNS, "flag", "value")
    return long.groupBy("flag").agg(
        F.count(F.when(F.col("value"), 1)).alias("patients"), F.count(F.lit(1)).alias("n")
    ).select("flag", "patients", (F.col("patients") / F.col("n")).alias("share"))


def bp_control_by_group(assessed: DataFrame, demographics: DataFrame) -> DataFrame:
    """Share of diagnosed hypertensive patients at goal, by age group, sex and race.

    `assessed` already carries the flags, goal status, age and race of each patient; only sex is joined
    from the one-row-per-patient demographics.
    """
    pop = assessed.where(F.col("hx_htn") & F.col("at_goal").isNotNull()).select(
        "pt_id", "age_years", "race", "at_goal", "on_htn_meds").join(
        demographics.select("pt_id", "gender"), "pt_id", "left")
    out = pop.groupBy(age_group(F.col("age_years")).alias("age_group"), "gender", "race").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count(F.when(F.col("at_goal"), 1)).alias("at_goal_patients"),
        F.count(F.when(F.col("on_htn_meds"), 1)).alias("on_meds_patients"))
    return out.withColumn("control_rate", F.col("at_goal_patients") / F.col("patients"))


def approx_bp_percentiles(latest_bp: DataFrame, demographics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of latest pressures by age group (rank error about 1/accuracy)."""
    rows = latest_bp.join(demographics.select("pt_id", "age_years"), "pt_id", "left")
    qs = [0.5, 0.9]
    out = rows.groupBy(age_group(F.col("age_years")).alias("age_group")).agg(
        F.count(F.lit(1)).alias("patients"),
        F.percentile_approx("sbp", qs, accuracy).alias("s"),
        F.percentile_approx("dbp", qs, accuracy).alias("d"))
    return out.select("age_group", "patients",
                      F.col("s")[0].alias("sbp_p50"), F.col("s")[1].alias("sbp_p90"),
                      F.col("d")[0].alias("dbp_p50"), F.col("d")[1].alias("dbp_p90"))


def approx_distinct_patients(documents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Documents and an HyperLogLog++ estimate of distinct patients per source and month."""
    rows = documents.where(F.col("effective_ts").isNotNull()).withColumn(
        "month", F.trunc(F.to_date("effective_ts"), "month"))
    return rows.groupBy("source_system", "month").agg(
        F.count(F.lit(1)).alias("documents"), F.approx_count_distinct("pt_id", rsd).alias("patients"))


def antihypertensive_class_use(meds: DataFrame, drug_table: DataFrame) -> DataFrame:
    """Patients and medication rows naming a drug of each spreadsheet class; classes without a match give 0."""
    classes = drug_table.where(F.col("drug_class").isNotNull()).select("drug_class").distinct()
    class_terms = broadcast_if_small(drug_terms(drug_table, keep_class=True)
                                     .where(F.col("drug_class").isNotNull()))
    named = meds.select("pt_id", norm_name(F.col("generic_name")).alias("name"))
    hits = named.join(class_terms, named["name"] == class_terms["term"]).groupBy("drug_class").agg(
        F.countDistinct("pt_id").alias("patients"), F.count(F.lit(1)).alias("med_rows"))
    return classes.join(hits, "drug_class", "left").select(
        "drug_class", F.coalesce("patients", F.lit(0)).alias("patients"),
        F.coalesce("med_rows", F.lit(0)).alias("med_rows"))


def unmatched_medication_names(meds: DataFrame, drug_table: DataFrame) -> DataFrame:
    """Medication names matching no sheet term, with how many rows, patients and documents list them."""
    terms = broadcast_if_small(drug_terms(drug_table))
    named = meds.select("pt_id", "doc_path", norm_name(F.col("generic_name")).alias("name")) \
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
    missing = named.join(terms, named["name"] == terms["term"], "left_anti")
    return missing.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("pt_id").alias("patients"),
        F.countDistinct("doc_path").alias("documents"))


def untreated_hypertensives(assessed: DataFrame, documents: DataFrame) -> DataFrame:
    """Diagnosed hypertensive patients off goal with no antihypertensive listed."""
    last_doc = documents.groupBy("pt_id").agg(F.max("effective_ts").alias("last_document_ts"))
    gap = assessed.where(F.col("hx_htn") & (F.col("at_goal") == F.lit(False)) & ~F.col("on_htn_meds"))
    return gap.join(last_doc, "pt_id", "left").select(
        "pt_id", "sbp", "dbp", "bp_ts", "sbp_goal", "dbp_goal", "stage2", "last_document_ts")


def encounter_volume_monthly(encounters: DataFrame) -> DataFrame:
    """Distinct encounters (patient, time, type) and patients per month and encounter type."""
    visits = encounters.where(F.col("encounter_ts").isNotNull()) \
        .select("pt_id", "encounter_ts", "encounter_type").distinct()
    return visits.withColumn("month", F.trunc(F.to_date("encounter_ts"), "month")) \
        .groupBy("month", "encounter_type").agg(
            F.count(F.lit(1)).alias("encounters"), F.countDistinct("pt_id").alias("patients"))


def latest_result_per_test(results: DataFrame) -> DataFrame:
    """Per patient and test, the most recent result (ties: greatest value text) and the number of results."""
    order = F.struct(F.col("result_ts"), F.col("value_text").isNotNull(), F.coalesce("value_text", F.lit("")))
    keep = F.struct("result_ts", "value_text", "value_num", "units")
    agg = results.where(F.col("test").isNotNull() & F.col("result_ts").isNotNull()) \
        .groupBy("pt_id", "test").agg(F.max_by(keep, order).alias("r"), F.count(F.lit(1)).alias("n_results"))
    return agg.select("pt_id", "test", "r.result_ts", "r.value_text", "r.value_num", "r.units", "n_results")


def medication_code_conflicts(meds: DataFrame) -> DataFrame:
    """Per patient and medication name, the distinct RxNorm code lists when there is more than one.

    The name is the trimmed, lower-cased generic name; a row's code list is its RxNorm digit runs
    joined by ','; rows without any code are left out. Groups are (patient, name), and the aggregate
    buffers are sets of distinct code lists, so a patient with very many documents still combines
    map-side into a handful of values per name.
    """
    rows = meds.select(
        "pt_id", "doc_path", norm_name(F.col("generic_name")).alias("name"),
        F.array_join("rxnorm", ",").alias("codes"),
    ).where(F.col("name").isNotNull() & (F.col("name") != "") & (F.col("codes") != ""))
    grouped = rows.groupBy("pt_id", "name").agg(
        F.array_sort(F.collect_set("codes")).alias("code_lists"),
        F.count(F.lit(1)).alias("rows"), F.countDistinct("doc_path").alias("documents"))
    return grouped.where(F.size("code_lists") >= 2).select(
        "pt_id", "name", "code_lists", F.size("code_lists").alias("variants"), "rows", "documents")


_NUMBER = r"(\d+(?:\.\d+)?)"


def reference_bounds(text: Column) -> Column:
    """Bounds of a reference-range cell: 'a-b' gives [a, b], '<x' an upper and '>x' a lower limit.

    Returns struct(low, high, low_inclusive, high_inclusive); both bounds NULL when the text has none
    of these forms. Spaces around the parts are allowed; '<=' and '>=' make the limit inclusive.
    """
    s = strip_ws(text)
    between = rf"^{_NUMBER}\s*-\s*{_NUMBER}$"
    below = rf"^<(=?)\s*{_NUMBER}$"
    above = rf"^>(=?)\s*{_NUMBER}$"

    def num(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i).cast("double")

    low = F.when(s.rlike(between), num(between, 1)).when(s.rlike(above), num(above, 2))
    high = F.when(s.rlike(between), num(between, 2)).when(s.rlike(below), num(below, 2))
    low_inc = F.when(s.rlike(between), F.lit(True)).when(s.rlike(above), F.regexp_extract(s, above, 1) == "=")
    high_inc = F.when(s.rlike(between), F.lit(True)).when(s.rlike(below), F.regexp_extract(s, below, 1) == "=")
    return F.struct(low.alias("low"), high.alias("high"), low_inc.alias("low_inclusive"),
                    high_inc.alias("high_inclusive"))


def results_out_of_range(results: DataFrame) -> DataFrame:
    """Latest result per patient and test that lies outside the reference range written beside it.

    `results` needs the results-table columns plus `reference_range`. The latest result per
    (pt_id, test) is chosen as in `latest_result_per_test` (greatest time, then greatest value text);
    it is reported when its number and the range both parse and the number is below the lower or above
    the upper limit ('low' or 'high').
    """
    order = F.struct(F.col("result_ts"), F.col("value_text").isNotNull(), F.coalesce("value_text", F.lit("")))
    keep = F.struct("result_ts", "value_text", "value_num", "units", "reference_range")
    latest = results.where(F.col("test").isNotNull() & F.col("result_ts").isNotNull()) \
        .groupBy("pt_id", "test").agg(F.max_by(keep, order).alias("r")) \
        .select("pt_id", "test", "r.*")
    b = reference_bounds(F.col("reference_range"))
    v = F.col("value_num")
    too_low = F.when(b["low_inclusive"], v < b["low"]).otherwise(v <= b["low"])
    too_high = F.when(b["high_inclusive"], v > b["high"]).otherwise(v >= b["high"])
    status = F.when(F.coalesce(too_low, F.lit(False)), "low").when(F.coalesce(too_high, F.lit(False)), "high")
    flagged = latest.select("*", b["low"].alias("range_low"), b["high"].alias("range_high"), status.alias("status"))
    return flagged.where(F.col("status").isNotNull()).select(
        "pt_id", "test", "result_ts", "value_text", "value_num", "units", "reference_range", "range_low",
        "range_high", "status")
