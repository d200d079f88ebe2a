"""Reading the input tables and resolving the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LANDING = "ccda_documents"
DRUG_SHEET = "drug_class_sheet"
SECTION_TITLES = "section_titles"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as `{data_dir}/{name}.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for a job's intermediate or output tables, under the session's checkpoint folder.

    The checkpoint folder is the shared location the cluster names in `spark.checkpoint.dir`. A local
    session without one gets a temporary folder; on a cluster that would leave each executor's files
    where no other can read them, so a missing setting is an error there. Each call gets a fresh
    sub-folder so concurrent runs never touch each other's files.
    """
    base = checkpoint_root(spark)
    if base is None:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ccdaspark-"))
        base = spark.sparkContext.getCheckpointDir()
    return os.path.join(base, "ccdaspark", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written once as Parquet under the shared working folder and read back.

    This cuts the lineage, so a lost executor costs no recomputation, gives the planner real sizes,
    and keeps several uses of `df` from computing it again. The folder goes when the session's JVM ends, or
    before with `discard`.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    df.write.parquet(path)
    release_shuffles(spark)
    fs, folder = file_system(spark, path)
    fs.deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that `stored` has written, once no result still to be computed reads them."""
    for table in tables:
        fs, folder = file_system(table.sparkSession, table.stored_path)
        fs.delete(folder, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs, which it does only after a garbage collection on the driver.

    The scheduler holds on to its last job, so a trivial one takes that place, and events hold a plan until they
    are handled.
    """
    sc = spark.sparkContext
    spark.range(0, 1, 1, 1).collect()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    sc._jvm.System.gc()


def file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def checkpoint_root(spark: SparkSession) -> str | None:
    """The checkpoint folder of the session, from the context or the `spark.checkpoint.dir` setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None
