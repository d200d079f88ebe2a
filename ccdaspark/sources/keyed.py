"""Tables kept current by key, where an update rewrites only the parts it touches.

Rows are dealt to hash buckets by their key. An update merges its rows with those already held in their buckets and
writes these buckets anew; the files of all others stay as they are. Last comes a small list of where each bucket's
rows lie, so readers see an update whole or not at all. Updates carry rising numbers: one that was already completed
changes nothing when it is run again, and one that stopped half-way is done over.

Earlier files stay for retention policies to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ccdaspark.sources.tables import file_system

BUCKETS = 32


def _updates(spark: SparkSession, base: str) -> list[int]:
    """Numbers of the completed updates, latest first."""
    fs, root = file_system(spark, f"{base}/lists")
    if not fs.exists(root):
        return []
    numbers = sorted((int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(root)), reverse=True)
    return [n for n in numbers if fs.exists(file_system(spark, f"{base}/lists/update={n}/_SUCCESS")[1])]


def buckets_of(spark: SparkSession, base: str, before: int | None = None) -> dict[int, int]:
    """The update that wrote each bucket, as of now or before an update; one entry a bucket at most."""
    known = [n for n in _updates(spark, base) if before is None or n < before]
    if not known:
        return {}
    return {r["bucket"]: r["written"] for r in spark.read.parquet(f"{base}/lists/update={known[0]}").collect()}


def read_keyed(spark: SparkSession, base: str, schema: str, before: int | None = None, only: set[int] | None = None) -> DataFrame:
    """The table's rows, as of now or before an update, of all buckets or only some."""
    held = buckets_of(spark, base, before)
    paths = [f"{base}/rows/update={n}/bucket={b}" for b, n in held.items() if only is None or b in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def next_update(spark: SparkSession, base: str) -> int:
    """The number for an update that follows the last completed one."""
    return max(_updates(spark, base), default=-1) + 1


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def touched_buckets(rows: DataFrame, key: str, buckets: int = BUCKETS) -> set[int]:
    """The buckets that the rows fall in."""
    return {r["bucket"] for r in rows.select(bucket_of(key, buckets)).distinct().collect()}


def upsert(rows: DataFrame, base: str, schema: str, key: str, order: list[str], update: int, count: str | None = None,
           buckets: int = BUCKETS) -> None:
    """Merge rows into the table at `base`: one row a key, the greatest by `order`, NULL lowest, then by the other columns.

    `count` names a column to add up over a key's rows. `rows` is read twice, so it should be stored or persisted. `buckets`
    has to stay the same for a table; choose it so that a bucket fits in a task.

    Rows are dealt out once, by bucket, which serves both the grouping by key and the writing of buckets.
    """
    spark = rows.sparkSession
    if update in _updates(spark, base):
        return
    held = buckets_of(spark, base, before=update)
    touched = touched_buckets(rows, key, buckets)
    names = spark.createDataFrame([], schema).columns
    both = rows.select(*names).unionByName(read_keyed(spark, base, schema, update, touched)).select(bucket_of(key, buckets), "*")
    rest = [c for c in names if c not in (key, count, *order)]
    total = [F.sum(count).alias(count)] if count else []
    newest = both.repartition("bucket").groupBy("bucket", key).agg(F.max(F.struct(*order, *rest)).alias("newest"), *total)
    newest.select("bucket", key, "newest.*", *([count] if count else [])).write.mode("overwrite").partitionBy("bucket") \
        .parquet(f"{base}/rows/update={update}")
    lists = sorted((held | dict.fromkeys(touched, update)).items())
    spark.createDataFrame(lists, "bucket int, written long").coalesce(1).write.mode("overwrite").parquet(f"{base}/lists/update={update}")
