"""A patient's whole record as numbered pages of bounded size, however many documents the patient has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ccdaspark.operators.patients import RECORD_PARTS
from ccdaspark.sources.tables import stored

PLACE = ["pt_id", "part", "doc_path", "table_no", "row_no"]


def record_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of the clinical tables named in RECORD_PARTS in one form; `part` is the table's place among them."""
    rows = [tables[name].select(
        "pt_id", F.lit(i).alias("part"), "doc_path", "table_no", "row_no", F.lit(name).alias("section"),
        F.array(*[F.col(f).cast("string") for f in fields]).alias("fields")) for i, (name, fields) in enumerate(RECORD_PARTS.items())]
    return reduce(DataFrame.unionByName, rows)


def numbered(rows: DataFrame) -> DataFrame:
    """Rows with `n`, their number within the patient from 0, in the order of PLACE.

    Sorting by range splits a patient with very many rows over tasks. Each task's share is numbered by itself, and the sizes
    of the earlier shares, one row for each task and patient, are added. The shares are stored, as they could differ if they were computed again.
    """
    shares = stored(rows.repartitionByRange(*PLACE).withColumn("share", F.spark_partition_id()), "record-rows")
    ahead = Window.partitionBy("pt_id").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shares.groupBy("pt_id", "share").agg(F.count(F.lit(1)).alias("size")).select(
        "pt_id", "share", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("pt_id", "share").orderBy(*PLACE[1:])) - 1
    return shares.withColumn("within", within).join(offsets, ["pt_id", "share"]).withColumn("n", F.col("offset") + F.col("within"))


def patient_record_pages(tables: dict[str, DataFrame], page_rows: int = 500) -> DataFrame:
    """Pages of at most `page_rows` rows: pt_id, page_no from 1, and the page's rows by table, document and row."""
    row = F.struct("n", "section", "doc_path", "table_no", "row_no", "fields")
    pages = numbered(record_rows(tables)).groupBy("pt_id", (F.floor(F.col("n") / page_rows) + 1).cast("int").alias("page_no")).agg(
        F.sort_array(F.collect_list(row)).alias("rows"))
    return pages.withColumn("rows", F.transform("rows", lambda r: r.dropFields("n")))
