"""One chart per patient: each clinical entry once, whatever number of documents repeats it, and a copy for research."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccdaspark.functions.dates import chart_ts
from ccdaspark.functions.values import bmi_value, bp_value
from ccdaspark.operators.broadcast import broadcast_if_small
from ccdaspark.operators.clinical import all_role_rows, row_text

ENTRY = ["pt_id", "kind", "item", "event_ts", "value_text", "qualifier"]
OLDEST = 90


def item_name(text: Column) -> Column:
    """Lower-cased and trimmed, with each run of spaces, tabs or line breaks as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def chart_entries(docs: DataFrame) -> DataFrame:
    """The rows of all five clinical tables in one schema: the entry's columns, doc_path and effective_ts.

    The documents are read once for all tables.
    """
    shapes = {  # by role: kind, and which text is the item, time, value and qualifier
        "encounters": ("encounter", "encounter_type", "encounter_date_text", None, None),
        "problems": ("problem", "description", "problem_date_text", None, "status"),
        "vitals": ("vital", "vital_name", "date_text", "value_text", None),
        "results": ("result", "test", "date_text", "value_text", "units"),
        "medications": ("medication", "generic_name", None, None, "strength"),
    }
    rows = all_role_rows(docs, "effective_ts")

    def of_role(text) -> Column:
        return F.coalesce(*[F.when(F.col("role") == role, text(role, shape)) for role, shape in shapes.items() if text(role, shape) is not None])

    part = lambda i: of_role(lambda role, shape: row_text(role, shape[i]) if shape[i] else None)
    texts = rows.select("pt_id", of_role(lambda role, shape: F.lit(shape[0])).alias("kind"), part(1).alias("item"), part(2).alias("date_text"),
                        part(3).alias("value_text"), part(4).alias("qualifier"), "doc_path", "effective_ts")
    return texts.select("pt_id", "kind", item_name(F.col("item")).alias("item"), chart_ts(F.col("date_text")).alias("event_ts"),
                        "value_text", "qualifier", "doc_path", "effective_ts")


def reconciled_chart(entries: DataFrame) -> DataFrame:
    """Each distinct entry once, with the number of documents that report it and the first and last of their times.

    NULL equals NULL, so every row of `entries` belongs to one row here. Repeats combine before the shuffle.
    """
    return entries.groupBy(*ENTRY).agg(
        F.countDistinct("doc_path").alias("documents"), F.min("effective_ts").alias("first_seen"), F.max("effective_ts").alias("last_seen"))


def pseudonym(secret: str) -> Column:
    """A function of a column that replaces ids by keyed digests.

    It runs in Python, once for each patient: a built-in digest would show the secret in query plans and event logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def digest(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(key, i.encode(), hashlib.sha256).hexdigest())

    return digest


def common_texts(chart: DataFrame, column: str, min_patients: int) -> DataFrame:
    """Texts of a column that at least `min_patients` patients have under the same kind: (kind, column, is_common)."""
    seen = chart.where(F.col(column).isNotNull()).groupBy("kind", column).agg(F.countDistinct("pt_id").alias("patients"))
    return seen.where(F.col("patients") >= min_patients).select("kind", column, F.lit(True).alias(f"{column}_common"))


def deidentified_extract(chart: DataFrame, demographics: DataFrame, secret: str, min_patients: int = 5) -> DataFrame:
    """The chart without names, ids, documents or dates.

    `person` stands for the patient id and can only be computed with the secret. Days count from the patient's first dated
    entry. Ages over 90 become 90. Items and qualifiers that fewer than `min_patients` patients share become NULL. `chart`
    should be a written table, since it is read several times.
    """
    first_day = chart.groupBy("pt_id").agg(F.min(F.to_date("event_ts")).alias("first_day"))
    people = first_day.join(demographics.select("pt_id", "gender", "race", "age_years"), "pt_id", "left").select(
        "pt_id", pseudonym(secret)("pt_id").alias("person"), "first_day", "gender", "race",
        F.when(F.col("age_years") > OLDEST, OLDEST).otherwise(F.col("age_years")).cast("int").alias("age_years"))
    rows = chart
    for column in ("item", "qualifier"):
        rows = rows.join(broadcast_if_small(common_texts(chart, column, min_patients)), ["kind", column], "left")
    text = F.col("value_text")
    return rows.join(people, "pt_id").select(
        "person", "age_years", "gender", "race", "kind", F.when(F.col("item_common"), F.col("item")).alias("item"),
        F.datediff(F.to_date("event_ts"), "first_day").alias("day_no"), F.coalesce(bp_value(text), bmi_value(text)).alias("value"),
        F.when(F.col("qualifier_common"), F.col("qualifier")).alias("qualifier")).distinct()
