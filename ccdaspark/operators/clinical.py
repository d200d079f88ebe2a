"""The five clinical section tables: encounters, problems, vital signs, results and medications.

Each table takes, per accepted document, the last section whose title matches the role's title (or
one of several titles), cuts its narrative tables into rows and picks cells by header name, except
vital signs, which are read by position. Rows repeated within or across documents are kept. Columns of the documents
that a caller names in `keep` stay beside each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccdaspark.functions.dates import chart_ts
from ccdaspark.functions.text import digit_runs
from ccdaspark.functions.values import bp_value
from ccdaspark.operators.sections import cell, chosen_section, explode_rows, role_rows

# Default section title of each clinical role.
ROLE_TITLES = {
    "encounters": "Encounters",
    "problems": "Problem List",
    "vitals": "Vital Signs",
    "results": "Results",
    "medications": "Medications",
}

_KEY = ("doc_path", "pt_id", "table_no", "row_no")

# The texts that each table takes from a row, by the header or position of their cell.
_TEXTS = {
    "encounters": {"encounter_date_text": "Date", "encounter_type": "Type"},
    "problems": {"description": "Problem Description", "problem_date_text": "Date", "status": "Status"},
    "vitals": {"vital_name": 0, "date_text": 1, "value_text": 2},
    "results": {"test": "Test", "date_text": "Date", "value_text": "Value", "units": "Units"},
    "medications": {"generic_name": "GenericName", "strength": "ProductStrength", "rxnorm_text": "RXnormCode"},
}


def row_text(role: str, name: str) -> Column:
    """A text of a role's table, such as `status` of problems, from a fitted row (`headers` and `cells`)."""
    place = _TEXTS[role][name]
    return F.get("cells", place) if isinstance(place, int) else cell(F.col("headers"), F.col("cells"), place)


def _texts(role: str) -> list[Column]:
    return [row_text(role, name).alias(name) for name in _TEXTS[role]]


def all_role_rows(docs: DataFrame, *keep: str) -> DataFrame:
    """The fitted rows of all five tables with their `role`, from one reading of the documents."""
    chosen = F.array(*[F.struct(F.lit(role).alias("role"), chosen_section(F.col("sections"), F.array(F.lit(title)))["tables"].alias("tables"))
                       for role, title in ROLE_TITLES.items()])
    tables = docs.select("doc_path", "pt_id", *keep, F.explode(chosen).alias("chosen")).select(
        "doc_path", "pt_id", *keep, "chosen.role", F.explode("chosen.tables").alias("t"))
    return explode_rows(tables, "doc_path", "pt_id", *keep, "role")


def encounters_table(docs: DataFrame, title: str | Column = ROLE_TITLES["encounters"], *keep: str) -> DataFrame:
    rows = role_rows(docs, title, *keep)
    picked = rows.select(*_KEY, *keep, *_texts("encounters"))
    return picked.withColumn("encounter_ts", chart_ts(F.col("encounter_date_text")))


def problems_table(docs: DataFrame, title: str | Column = ROLE_TITLES["problems"], *keep: str) -> DataFrame:
    rows = role_rows(docs, title, *keep)
    return rows.select(*_KEY, *keep, *_texts("problems"))


def vitals_table(docs: DataFrame, title: str | Column = ROLE_TITLES["vitals"], *keep: str) -> DataFrame:
    rows = role_rows(docs, title, *keep)
    return rows.select(*_KEY, *keep, *_texts("vitals")).withColumn("obs_ts", chart_ts(F.col("date_text")))


def results_table(docs: DataFrame, title: str | Column = ROLE_TITLES["results"], *keep: str) -> DataFrame:
    rows = role_rows(docs, title, *keep)
    picked = rows.select(*_KEY, *keep, *_texts("results"))
    return picked.select(
        "*", chart_ts(F.col("date_text")).alias("result_ts"), bp_value(F.col("value_text")).alias("value_num"))


def results_with_range(docs: DataFrame, title: str | Column = ROLE_TITLES["results"]) -> DataFrame:
    """The results table with the cell under 'Reference Range' added as `reference_range`."""
    rows = role_rows(docs, title)
    picked = rows.select(*_KEY, *_texts("results"), cell(F.col("headers"), F.col("cells"), "Reference Range").alias("reference_range"))
    return picked.select(
        "*", chart_ts(F.col("date_text")).alias("result_ts"), bp_value(F.col("value_text")).alias("value_num"))


def medications_table(docs: DataFrame, title: str | Column = ROLE_TITLES["medications"], *keep: str) -> DataFrame:
    rows = role_rows(docs, title, *keep)
    picked = rows.select(*_KEY, *keep, *_texts("medications"))
    return picked.select(
        *_KEY, *keep, "generic_name", F.upper("generic_name").alias("name_upper"), "strength",
        digit_runs(F.col("rxnorm_text")).alias("rxnorm"), digit_runs(F.col("strength")).alias("dosage"),
    )


def role_table(role: str, docs: DataFrame, title: str | Column | None = None, *keep: str) -> DataFrame:
    """The table of a clinical role, with its default title unless one is given."""
    build = {
        "encounters": encounters_table, "problems": problems_table, "vitals": vitals_table,
        "results": results_table, "medications": medications_table,
    }[role]
    return build(docs, ROLE_TITLES[role] if title is None else title, *keep)
