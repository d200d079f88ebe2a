"""A training corpus from raw documents: quality, near duplicates, secrets, source mix, packed sequences.

Each stage takes (spark, docs, data_dir), works on all documents that the stage before kept, and returns the
columns of `documents`; the last returns the pieces of packed sequences. Every stage's result is written as
Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ccdaspark.llm import mixing, near_duplicates, packing, quality, queries, secrets
from ccdaspark.llm.words import word_count
from ccdaspark.sources.tables import read_table, stored

MIX_SEED = 29


def as_one(docs: DataFrame, *needed: str | Column) -> DataFrame:
    """The documents' columns held together as `document`, beside those that a stage needs, so that no name of a stage's own
    meets one of theirs."""
    return docs.select(F.struct("*").alias("document"), *needed)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality.rate_quality(as_one(docs, "text"), ["document"]).where("kept").select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, or any if none has one. Rows are told apart
    by a stored key, so ids may be missing or repeated."""
    rows = stored(as_one(docs, "doc_id").withColumn("row_key", F.monotonically_increasing_id()), "corpus-rows")
    groups = near_duplicates.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "document.text"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = (rows.select("row_key", "doc_id")
             .join(groups.select(F.col("doc_id").alias("row_key"), "component_id"), "row_key")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key"))
    return rows.join(first, "row_key", "left_semi").select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by the names of their kinds."""
    clean = secrets.redact(secrets.find_secrets(as_one(docs, "doc_id", "text")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights: each document as often as the mix takes its words.

    A part of a document that is left becomes one more copy with a seeded chance equal to that part, so documents of
    any length stay in proportion.
    """
    mixed = mixing.mix_sources(as_one(docs, "doc_id", "source", word_count(F.col("text")).alias("size")))
    chance = F.pmod(F.xxhash64(F.lit(MIX_SEED), "doc_id", "document.text"), F.lit(1 << 30)) / (1 << 30)
    times = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + chance)).otherwise(0).cast("int")
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), times))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces of training sequences."""
    return packing.pack_documents(docs, queries.vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("secrets", hide_secrets),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
