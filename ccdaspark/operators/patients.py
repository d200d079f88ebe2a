"""Per-patient tables: demographics, history flags, medication flags and use, features and records.

All per-patient results are keyed by `pt_id` and pool every accepted document of the patient. They
are built with grouped aggregates that combine map-side, then joined one row per patient.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccdaspark.functions.codes import ETHNICITY_LABELS, RACE_LABELS, decode
from ccdaspark.functions.text import norm_name
from ccdaspark.operators.broadcast import broadcast_if_small
from ccdaspark.sources.drug_sheet import DIURETIC_CLASS, drug_terms

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Problem-list keywords, matched ignoring case. The infarction keyword is accepted both spelled
# correctly and as 'infaraction', a misspelling found in older rule sets.
KEYWORDS = {
    "htn": ["hypertensi"],
    "unstable_angina": ["unstable angina"],
    "angina": ["angina"],
    "mi": ["myocardial infarction", "myocardial infaraction"],
    "stroke": ["stroke"],
    "hf": ["heart failure"],
    "preserved": ["preserved ejection"],
    "dm": ["diabetes mellitus"],
    "ckd": ["chronic kidney"],
}

FLAG_COLUMNS = ["hx_htn", "hx_ua", "hx_sihd", "hx_mi", "hx_stktia", "hx_cvd", "hx_hf", "hx_hfpef",
                "hx_dm", "hx_ckd"]


def patient_ids(docs: DataFrame) -> DataFrame:
    """Distinct patient ids of accepted documents."""
    return docs.select("pt_id").distinct()


def demographics_extract(docs: DataFrame) -> DataFrame:
    return docs.select("doc_path", "pt_id", "demo.*")


def patient_demographics(extract: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per patient from the document with the greatest doc_path, decoded, with age as of `as_of`."""
    fields = [c for c in extract.columns if c != "pt_id"]
    latest = extract.groupBy("pt_id").agg(
        F.max_by(F.struct(*fields), "doc_path").alias("d")).select("pt_id", "d.*")
    days = F.datediff(F.lit(as_of), F.col("birth_date"))
    age = days / F.lit(365.0)
    return latest.select(
        "pt_id", "doc_path", "first_name", "last_name", "gender", "birth_date",
        age.alias("age"), F.floor(age).cast("int").alias("age_years"),
        decode(F.col("race_code"), RACE_LABELS).alias("race"),
        decode(F.col("ethnicity_code"), ETHNICITY_LABELS).alias("ethnicity"),
    )


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; a NULL part is left out, both NULL give NULL."""
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat_ws(" ", first, last))


def patient_profile(demographics: DataFrame) -> DataFrame:
    return demographics.select(
        "pt_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "age_years", "gender", "race")


def _hit(words: list[str]) -> Column:
    """Whether this problem row's description contains any of `words`, ignoring case; never NULL."""
    text = F.lower(F.col("description"))
    hit = F.lit(False)
    for w in words:
        hit = hit | F.coalesce(text.contains(w.lower()), F.lit(False))
    return hit


def _flags_from_hits(h: dict[str, Column]) -> list[Column]:
    """The ten history flags from per-patient keyword hits (each already coalesced to a boolean)."""
    hx_ua = h["unstable_angina"]
    hx_sihd = h["angina"] & ~hx_ua
    hx_mi = h["mi"]
    hx_hf = h["hf"]
    return [
        h["htn"].alias("hx_htn"), hx_ua.alias("hx_ua"), hx_sihd.alias("hx_sihd"), hx_mi.alias("hx_mi"),
        h["stroke"].alias("hx_stktia"), (hx_sihd | hx_ua | hx_mi).alias("hx_cvd"), hx_hf.alias("hx_hf"),
        (hx_hf & h["preserved"]).alias("hx_hfpef"), h["dm"].alias("hx_dm"), h["ckd"].alias("hx_ckd"),
    ]


def _med_row_flags(flagged: DataFrame) -> dict[str, Column]:
    name = F.lower(F.col("generic_name"))
    return {
        "on_htn_meds": F.col("htn_med"),
        "on_diuretics": F.col("diuretic"),
        "on_dm_meds": F.coalesce(name.contains("metformin"), F.lit(False)),
        "on_statin": F.coalesce(name.contains("statin"), F.lit(False)),
    }


MED_COLUMNS = ["on_htn_meds", "on_diuretics", "on_dm_meds", "on_statin"]

_STACK_TYPES = {
    **{f"kw_{k}": "boolean" for k in KEYWORDS},
    **{c: "boolean" for c in MED_COLUMNS},
    "bp_ts": "timestamp_ntz", "sbp": "double", "dbp": "double", "bmi_ts": "timestamp_ntz", "bmi": "double",
}


def _stack(parts: list[tuple[DataFrame, dict[str, Column]]], types: dict[str, str]) -> DataFrame:
    """Rows of several per-patient inputs in one schema: each part fills its own columns, the rest NULL."""
    out = None
    for df, cols in parts:
        sel = df.select("pt_id", *[
            (cols[c] if c in cols else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
        out = sel if out is None else out.unionByName(sel)
    return out


def _any(c: str) -> Column:
    return F.coalesce(F.bool_or(c), F.lit(False))


def condition_flags(docs: DataFrame, problems: DataFrame, keywords: dict[str, list[str]] = KEYWORDS) -> DataFrame:
    """History flags per patient from every problem-list row of every accepted document.

    Patient ids and problem rows are stacked and grouped once by `pt_id`, so there is one shuffle of
    map-side partial results and no join. Flags combine per patient, so the parts of a combined
    flag may come from different rows. Patients without problem rows get all-false flags.
    """
    types = {f"kw_{k}": "boolean" for k in keywords}
    stacked = _stack([(docs, {}), (problems, {f"kw_{k}": _hit(w) for k, w in keywords.items()})], types)
    hits = stacked.groupBy("pt_id").agg(*[_any(f"kw_{k}").alias(k) for k in keywords])
    return hits.select("pt_id", *_flags_from_hits({k: F.col(k) for k in keywords}))


def term_flags(drug_table: DataFrame) -> DataFrame:
    """Distinct search terms with whether each belongs to the diuretic class."""
    pairs = drug_terms(drug_table, keep_class=True)
    return pairs.groupBy("term").agg(F.bool_or(F.col("drug_class") == DIURETIC_CLASS).alias("is_diuretic"))


def medication_flag(meds: DataFrame, drug_table: DataFrame) -> DataFrame:
    """Medication rows marked when the whole trimmed, lower-cased name equals a sheet term."""
    terms = broadcast_if_small(term_flags(drug_table))
    joined = meds.join(terms, norm_name(meds["generic_name"]) == terms["term"], "left")
    return joined.select(
        "doc_path", "pt_id", "table_no", "row_no", "generic_name", "strength",
        F.col("term").isNotNull().alias("htn_med"),
        F.coalesce(F.col("is_diuretic"), F.lit(False)).alias("diuretic"),
    )


def medication_use(docs: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per patient: any antihypertensive, diuretic, metformin or statin among all listed medications."""
    types = {c: "boolean" for c in MED_COLUMNS}
    stacked = _stack([(docs, {}), (flagged, _med_row_flags(flagged))], types)
    return stacked.groupBy("pt_id").agg(*[_any(c).alias(c) for c in MED_COLUMNS])


def is_black(race: Column) -> Column:
    return F.coalesce(race.contains("Black") | race.contains("African"), F.lit(False))


def patient_features(docs: DataFrame, demographics: DataFrame, problems: DataFrame, flagged: DataFrame,
                     bp_candidates: DataFrame, bmi_candidates: DataFrame,
                     keywords: dict[str, list[str]] = KEYWORDS) -> DataFrame:
    """One wide row per patient: age, race, history flags, medication use and latest readings.

    Patient ids, problem rows, medication rows and complete BP and BMI readings are stacked in one
    schema and grouped once by `pt_id`: keyword and medication hits with `bool_or`, the latest
    readings with `max_by` over their times (times are unique per patient in the pivots). Every
    aggregate buffer is fixed-width, so the group-by stays hash-based and combines map-side; a
    patient holding a large share of all documents sends one partial row per partition. Only the
    demographics row (already one per patient) is joined afterwards.
    """
    stacked = _stack([
        (docs, {}),
        (problems, {f"kw_{k}": _hit(w) for k, w in keywords.items()}),
        (flagged, _med_row_flags(flagged)),
        (bp_candidates, {"bp_ts": F.col("obs_ts"), "sbp": F.col("sbp"), "dbp": F.col("dbp")}),
        (bmi_candidates, {"bmi_ts": F.col("obs_ts"), "bmi": F.col("bmi")}),
    ], _STACK_TYPES)
    per_patient = stacked.groupBy("pt_id").agg(
        *[_any(f"kw_{k}").alias(k) for k in keywords],
        *[_any(c).alias(c) for c in MED_COLUMNS],
        F.max("bp_ts").alias("bp_ts"), F.max_by("sbp", "bp_ts").alias("sbp"), F.max_by("dbp", "bp_ts").alias("dbp"),
        F.max_by("bmi", "bmi_ts").alias("bmi"),
    )
    demo = demographics.select("pt_id", "age_years", "race")
    joined = per_patient.join(demo, "pt_id", "left")
    return joined.select(
        "pt_id", "age_years", "race", is_black(F.col("race")).alias("is_black"),
        *_flags_from_hits({k: F.col(k) for k in keywords}),
        *MED_COLUMNS, "sbp", "dbp", "bp_ts", "bmi",
    )


# Tables of a patient record, with the fields each contributes, in record order.
RECORD_PARTS = {
    "encounters": ["encounter_date_text", "encounter_type"],
    "problems": ["description"],
    "vitals": ["vital_name", "date_text", "value_text"],
    "results": ["test", "date_text", "value_text"],
    "medications": ["generic_name", "strength"],
}


def patient_record(docs: DataFrame, encounters: DataFrame, problems: DataFrame, vitals: DataFrame,
                   results: DataFrame, medications: DataFrame) -> DataFrame:
    """Each patient's rows from every clinical table as nested arrays, in document and row order.

    The five tables are stacked as rows (part number, doc_path, table_no, row_no, up to three text
    fields) next to the patient's document paths and grouped once by `pt_id`: one shuffle and no
    joins. The sorted list is then split into one array per table.
    """
    tables = {"encounters": encounters, "problems": problems, "vitals": vitals, "results": results,
              "medications": medications}
    slots = ["f1", "f2", "f3"]

    def item(part_no: int, df: DataFrame, fields: list[str]) -> DataFrame:
        values = [F.col(f).cast("string") for f in fields] + [F.lit(None).cast("string")] * (3 - len(fields))
        return df.select("pt_id", F.struct(
            F.lit(part_no).alias("part"), F.col("doc_path"), F.col("table_no").cast("int").alias("table_no"),
            F.col("row_no").cast("int").alias("row_no"), *[v.alias(n) for v, n in zip(values, slots)]).alias("item"))

    paths = docs.select("pt_id", F.struct(
        F.lit(0).alias("part"), F.col("doc_path"), F.lit(None).cast("int").alias("table_no"),
        F.lit(None).cast("int").alias("row_no"), *[F.lit(None).cast("string").alias(n) for n in slots]).alias("item"))
    stacked = paths
    for i, (name, fields) in enumerate(RECORD_PARTS.items(), 1):
        stacked = stacked.unionByName(item(i, tables[name], fields))
    grouped = stacked.groupBy("pt_id").agg(F.sort_array(F.collect_list("item")).alias("items"))

    def part(i: int, fields: list[str]) -> Column:
        rows = F.filter("items", lambda x: x["part"] == i)
        if len(fields) == 1:
            return F.transform(rows, lambda x: x["f1"])
        return F.transform(rows, lambda x: F.struct(*[x[n].alias(f) for n, f in zip(slots, fields)]))

    return grouped.select(
        "pt_id",
        F.transform(F.filter("items", lambda x: x["part"] == 0), lambda x: x["doc_path"]).alias("doc_paths"),
        *[part(i, fields).alias(name) for i, (name, fields) in enumerate(RECORD_PARTS.items(), 1)],
    )
