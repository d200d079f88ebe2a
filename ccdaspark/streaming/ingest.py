"""Streaming ingest of landed documents, blood-pressure alerts, latest readings and arrival counts.

Landing rows are read as a file stream and merged per micro-batch into three tables that are always current
(`sources.keyed`), so reading a result regroups nothing:

* `documents`: one row per path with the text and validation result of its newest version. A late row with an older
  version never replaces a newer one;
* `readings`: the blood-pressure readings of each path's newest version;
* `latest_bp`: each patient's latest complete reading, formed anew for the patients whose documents a batch changed.

The stream's checkpoint names the batches, and a batch replayed after a stop changes only what it had left undone, so
nothing is lost or repeated.

Daily arrival counts use a stateful streaming aggregation without a watermark, so late rows are
still counted in their day; each batch's updated counts go to a log with one folder per batch, which a replayed
batch overwrites.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccdaspark.functions.values import bp_value
from ccdaspark.operators import cda, clinical, vitals
from ccdaspark.sources import keyed, landing
from ccdaspark.sources.tables import LANDING, read_table, work_dir

CURRENT = "doc_path string, xml string, received_at timestamp_ntz, source_system string, version_count long"
DOCUMENTS = ("doc_path string, received_at timestamp_ntz, xml string, source_system string, version_count long, reason string, "
             "pt_id string, effective_ts timestamp_ntz, section_count int, batch long")
READINGS = ("doc_path string, batch long, pt_id string, received_at timestamp_ntz, "
            "readings array<struct<obs_ts: timestamp_ntz, sbp_sum: double, n_sbp: long, dbp_sum: double, n_dbp: long>>")
LATEST_BP = "pt_id string, batch long, obs_ts timestamp_ntz, sbp double, dbp double"


def landing_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table as a file stream (every file of the table, in arrival order)."""
    schema = read_table(spark, data_dir, LANDING).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(data_dir, f"{LANDING}[.]parquet"))


def _write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(log, f"batch_id={batch_id}"))


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Merge a batch of landing rows into the current documents, then bring their readings and patients up to date."""
    spark = batch.sparkSession
    documents, readings, latest = (os.path.join(out_dir, t) for t in ("documents", "readings", "latest_bp"))
    winners = landing.document_current(batch).withColumn("raw", F.col("xml"))
    parsed = cda.parse_documents(winners, extra=("raw", "version_count"), titles=[clinical.ROLE_TITLES["vitals"]]) \
        .withColumn("batch", F.lit(batch_id).cast("long")).persist()
    keyed.upsert(parsed.withColumnRenamed("raw", "xml"), documents, DOCUMENTS, "doc_path", ["received_at", "xml", "source_system"],
                 batch_id, count="version_count")

    # Versions older than the one a path already had change no readings.
    changed = keyed.read_keyed(spark, documents, DOCUMENTS).where(F.col("batch") == batch_id).select("doc_path")
    won = parsed.join(changed, "doc_path", "left_semi")
    theirs = won.select("doc_path", "batch", "pt_id", "received_at").join(document_readings(won), "doc_path", "left").persist()
    keyed.upsert(theirs, readings, READINGS, "doc_path", ["batch"], batch_id)

    # A corrected version may name another patient than the one it replaces.
    before = keyed.read_keyed(spark, readings, READINGS, before=batch_id).join(theirs, "doc_path", "left_semi")
    patients = theirs.select("pt_id").unionByName(before.select("pt_id")).where(F.col("pt_id").isNotNull()).distinct()
    pooled = pooled_latest(keyed.read_keyed(spark, readings, READINGS).join(patients, "pt_id", "left_semi"))
    rows = patients.join(pooled, "pt_id", "left").withColumn("batch", F.lit(batch_id).cast("long")).persist()
    keyed.upsert(rows, latest, LATEST_BP, "pt_id", ["batch"], batch_id)
    for df in (rows, theirs, parsed):
        df.unpersist()


def document_readings(parsed: DataFrame) -> DataFrame:
    """Per accepted document with readings, sums and counts of its systolic and diastolic values at each time."""
    vit = clinical.vitals_table(parsed.where(F.col("reason").isNull()))
    rows = vit.where(F.col("vital_name").contains("BP") & F.col("obs_ts").isNotNull())
    sys_v = F.when(F.col("vital_name") == vitals.SYSTOLIC, bp_value(F.col("value_text")))
    dia_v = F.when(F.col("vital_name") == vitals.DIASTOLIC, bp_value(F.col("value_text")))
    times = rows.groupBy("doc_path", "obs_ts").agg(
        F.sum(sys_v).alias("sbp_sum"), F.count(sys_v).alias("n_sbp"), F.sum(dia_v).alias("dbp_sum"), F.count(dia_v).alias("n_dbp"))
    return times.groupBy("doc_path").agg(
        F.sort_array(F.collect_list(F.struct("obs_ts", "sbp_sum", "n_sbp", "dbp_sum", "n_dbp"))).alias("readings"))


def pooled_latest(readings: DataFrame) -> DataFrame:
    """Latest complete reading per patient, with the values of one time pooled over the documents that name it."""
    times = readings.select("pt_id", F.explode("readings").alias("r")).groupBy("pt_id", "r.obs_ts").agg(
        F.sum("r.sbp_sum").alias("s"), F.sum("r.n_sbp").alias("n_sbp"), F.sum("r.dbp_sum").alias("d"), F.sum("r.n_dbp").alias("n_dbp"))
    mean = lambda total, n: F.when(F.col(n) > 0, F.col(total) / F.col(n))
    return vitals.latest_bp(times.select("pt_id", "obs_ts", mean("s", "n_sbp").alias("sbp"), mean("d", "n_dbp").alias("dbp"), "n_sbp", "n_dbp"))


def current_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained document table: one row per path with its newest text and how many versions landed."""
    return keyed.read_keyed(spark, os.path.join(out_dir, "documents"), DOCUMENTS)


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_documents(spark, out_dir).where(F.col("reason").isNull()).select(
        "doc_path", "pt_id", "source_system", "received_at", "effective_ts", "section_count")


def rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_documents(spark, out_dir).where(F.col("reason").isNotNull()).select(
        "doc_path", "source_system", "received_at", "reason")


def bp_alerts(spark: SparkSession, out_dir: str, sbp_limit: float = 140, dbp_limit: float = 90) -> DataFrame:
    """Complete readings of current document versions at or above the limits, per document and time."""
    held = keyed.read_keyed(spark, os.path.join(out_dir, "readings"), READINGS)
    r = held.select("doc_path", "pt_id", "received_at", F.explode("readings").alias("r")).where("r.n_sbp > 0 and r.n_dbp > 0").select(
        "doc_path", "pt_id", "r.obs_ts", (F.col("r.sbp_sum") / F.col("r.n_sbp")).alias("sbp"),
        (F.col("r.dbp_sum") / F.col("r.n_dbp")).alias("dbp"), "received_at")
    return r.where((F.col("sbp") >= sbp_limit) | (F.col("dbp") >= dbp_limit))


def latest_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained table of each patient's latest complete reading."""
    held = keyed.read_keyed(spark, os.path.join(out_dir, "latest_bp"), LATEST_BP)
    return held.where(F.col("obs_ts").isNotNull()).select("pt_id", "obs_ts", "sbp", "dbp")


def run_stream(stream: DataFrame, handler, out_dir: str, name: str, output_mode: str = "append") -> None:
    """Run a stream to the end of the currently available input; restartable from its checkpoint."""
    query = (stream.writeStream.outputMode(output_mode)
             .foreachBatch(handler)
             .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def ingest_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    stream = landing_stream(spark, data_dir, max_files_per_trigger)
    run_stream(stream, lambda df, bid: process_batch(df, bid, out_dir), out_dir, "ingest")


def document_current(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the files of the landing table that are new since the last run into the current-documents table; return it.

    One row per path: the newest version, with how many versions landed. A run without new files changes nothing.
    """
    out_dir = out_dir or work_dir(spark, "document_current")
    table = os.path.join(out_dir, "current")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("version_count", F.lit(1).cast("long"))
        keyed.upsert(rows, table, CURRENT, "doc_path", ["received_at", "xml", "source_system"], batch_id, count="version_count")

    run_stream(landing_stream(spark, data_dir), merge, out_dir, "current")
    return keyed.read_keyed(spark, table, CURRENT)


def document_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landing table into the document tables; return the accepted current documents."""
    out_dir = out_dir or work_dir(spark, "document_stream_ingest")
    ingest_stream(spark, data_dir, out_dir)
    return ingested(spark, out_dir)


def streaming_bp_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "streaming_bp_alerts")
    ingest_stream(spark, data_dir, out_dir)
    return bp_alerts(spark, out_dir)


def streaming_latest_bp(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "streaming_latest_bp")
    ingest_stream(spark, data_dir, out_dir)
    return latest_readings(spark, out_dir)


def arrival_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of landed and usable rows per arrival day and source, judged row by row."""
    parsed = cda.document_reasons(stream.select("received_at", "source_system", "xml")).drop("xml")
    return parsed.groupBy(F.to_date("received_at").alias("day"), "source_system").agg(
        F.count(F.lit(1)).alias("landed"), F.count(F.when(F.col("reason").isNull(), 1)).alias("usable"))


def document_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest counts per (day, source) from the update log."""
    log = spark.read.parquet(os.path.join(out_dir, "counts"))
    latest = log.groupBy("day", "source_system").agg(
        F.max_by(F.struct("landed", "usable"), "batch_id").alias("c"))
    return latest.select("day", "source_system", "c.landed", "c.usable",
                         (F.col("c.landed") - F.col("c.usable")).alias("rejected"))


def counts_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    stream = arrival_counts(landing_stream(spark, data_dir, max_files_per_trigger))
    run_stream(stream, lambda df, bid: _write_batch(df, os.path.join(out_dir, "counts"), bid),
               out_dir, "counts", output_mode="update")


def streaming_document_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "streaming_document_counts")
    counts_stream(spark, data_dir, out_dir)
    return document_counts(spark, out_dir)
