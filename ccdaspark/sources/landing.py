"""The landing table and its merge into the current document set.

Files land as rows `(doc_path, xml, received_at, source_system)`. The same path may land several
times: exact repeats, and corrected versions with a later `received_at`. The current set keeps one
row per path: the greatest `received_at` wins, and among rows tied on it the greatest `xml` (binary
order, NULL lowest), then the greatest source name, so the merge is deterministic and idempotent
whatever the input order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The current document set in SQL (DuckDB dialect), over a view named ccda_documents.
DOCUMENT_CURRENT_SQL = """
SELECT doc_path, xml, received_at, source_system, version_count
FROM (SELECT doc_path, xml, received_at, source_system,
             count(*) OVER (PARTITION BY doc_path) AS version_count,
             row_number() OVER (PARTITION BY doc_path
                                ORDER BY received_at DESC, xml DESC NULLS LAST,
                                         source_system DESC NULLS LAST) AS version_rank
      FROM ccda_documents)
WHERE version_rank = 1
"""


def _version():
    """A landed version, in the order of preference: newer first, then a present text, then the larger text (binary order),
    then the larger source name, so even rows differing only in source resolve the same way every run.

    A single `max` over this struct orders and carries the text once, so the partial aggregates that
    cross the shuffle hold each kept document one time (a `max_by` would hold it twice: as value and
    as ordering key).
    """
    return F.struct(
        F.col("received_at").alias("received_at"),
        F.col("xml").isNotNull().alias("has_xml"),
        F.coalesce(F.col("xml"), F.lit("")).alias("xml_key"),
        F.col("source_system").alias("source_system"),
    )


def _unpack(v: str) -> list:
    return [
        F.when(F.col(f"{v}.has_xml"), F.col(f"{v}.xml_key")).alias("xml"),
        F.col(f"{v}.received_at").alias("received_at"),
        F.col(f"{v}.source_system").alias("source_system"),
    ]


def document_current(landed: DataFrame) -> DataFrame:
    """One row per distinct doc_path: the latest version, with the number of landed versions.

    The aggregate is partial (map-side), so a path landed many times ships one candidate per
    partition through the shuffle rather than every copy.
    """
    return (
        landed.groupBy("doc_path")
        .agg(F.max(_version()).alias("v"), F.count(F.lit(1)).alias("version_count"))
        .select("doc_path", *_unpack("v"), "version_count")
    )


def current_at(landed: DataFrame, days: list[dt.date]) -> DataFrame:
    """The versions that were current when each of some days began. One that was current on several has one row.

    `days` of the result holds the positions of a version's days in the list.
    """
    kept = [F.max(F.when(F.col("received_at") < F.lit(day).cast("timestamp_ntz"), _version())).alias(f"v{i}") for i, day in enumerate(days)]
    rows = landed.where(F.col("received_at") < F.lit(max(days)).cast("timestamp_ntz")).groupBy("doc_path").agg(*kept)
    versions = F.array(*[f"v{i}" for i in range(len(days))])
    each = rows.select("*", F.explode(F.array_distinct(F.array_compact(versions))).alias("v"))
    on = F.array_compact(F.array(*[F.when(F.col(f"v{i}") == F.col("v"), F.lit(i)) for i in range(len(days))]))
    return each.select("doc_path", *_unpack("v"), on.alias("days"))


def merge_current(current: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge newly landed rows into an existing current set; the same rule as `document_current`.

    Rows older than the kept version, or repeats of it, change nothing but the version count.
    """
    prior = current.select(
        "doc_path", "xml", "received_at", "source_system",
        F.col("version_count").cast("bigint").alias("n"),
    )
    fresh = landed.select("doc_path", "xml", "received_at", "source_system", F.lit(1).cast("bigint").alias("n"))
    both = prior.unionByName(fresh)
    return (
        both.groupBy("doc_path")
        .agg(F.max(_version()).alias("v"), F.sum("n").alias("version_count"))
        .select("doc_path", *_unpack("v"), "version_count")
    )


def read_document_folder(spark, path: str, source_system: str | None = None,
                         recursive: bool = False) -> DataFrame:
    """Read a folder of XML files as landing rows: one row per file, the whole file as `xml`.

    `doc_path` is the file's path, `received_at` its modification time (no time zone) and
    `source_system` the given name or NULL. Only files directly in the folder are read unless
    `recursive` is set. Files are read whole, so one document must fit in a task; they are not split.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("doc_path"),
        F.col("value").alias("xml"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.lit(source_system).cast("string").alias("source_system"),
    )
