"""Which section titles the sending sources use for the clinical tables, told from the tables' contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccdaspark.operators.broadcast import broadcast_if_small
from ccdaspark.operators.clinical import ROLE_TITLES
from ccdaspark.operators.sections import fit_rows


def table_roles(headers: Column, rows: Column) -> Column:
    """The clinical roles of a table by its headers; vital signs, which have no fixed ones, by their names in the first column."""
    has = lambda name: F.array_contains(headers, name)
    named = F.array_compact(F.array(
        F.when(has("Problem Description"), "problems"), F.when(has("GenericName"), "medications"), F.when(has("Test"), "results"),
        F.when(has("Date") & has("Type"), "encounters")))
    readings = F.exists(fit_rows(headers, rows), lambda r: F.coalesce(F.get(r, 0).rlike("BP|BMI"), F.lit(False)))
    return F.when(F.size(named) > 0, named).when(readings, F.array(F.lit("vitals")))


def section_title_map(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Per source, role and title: the documents with such a table, their share of the source's, and whether `listed` has it."""
    tables = docs.select("doc_path", "source_system", F.explode("sections").alias("s")).where(F.col("s.title").isNotNull()) \
        .select("doc_path", "source_system", F.col("s.title").alias("title"), F.explode("s.tables").alias("t")) \
        .where((F.size("t.headers") > 0) & (F.size("t.rows") > 0))
    found = tables.select("doc_path", "source_system", "title", F.explode(table_roles(F.col("t.headers"), F.col("t.rows"))).alias("section_role"))
    used = found.groupBy("source_system", "section_role", "title").agg(F.countDistinct("doc_path").alias("documents"))
    totals = docs.groupBy("source_system").agg(F.count(F.lit(1)).alias("total")).withColumnRenamed("source_system", "source")
    known = listed.select("source_system", "section_role", "title", F.lit(True).alias("known")).distinct()
    return used.join(totals, F.col("source_system").eqNullSafe(F.col("source"))) \
        .join(broadcast_if_small(known), ["source_system", "section_role", "title"], "left").select(
            "source_system", "section_role", "title", "documents", (F.col("documents") / F.col("total")).alias("share"),
            F.coalesce("known", F.lit(False)).alias("listed"))


def section_title_drift(docs: DataFrame) -> DataFrame:
    """Per source and month of writing, the share of documents in which no section has the default title of a role."""
    lacks = {role: F.count(F.when(~F.exists("sections", lambda s: s["title"].eqNullSafe(F.lit(title))), 1)) for role, title in ROLE_TITLES.items()}
    counted = docs.groupBy("source_system", F.trunc("effective_ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("documents"), *[n.alias(role) for role, n in lacks.items()])
    roles = F.explode(F.array(*[F.struct(F.lit(role).alias("section_role"), F.col(role).alias("lacking")) for role in ROLE_TITLES]))
    return counted.select("source_system", "month", "documents", roles.alias("r")).select(
        "source_system", "month", "r.section_role", "documents", "r.lacking", (F.col("r.lacking") / F.col("documents")).alias("lacking_share"))
