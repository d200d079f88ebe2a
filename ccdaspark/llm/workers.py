"""Making this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, GroupedData, SparkSession

SLICE_BYTES = 4_000_000
PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@cache
def _ship(application: str) -> None:
    """Send the package to the executors of this application, once."""
    root, name = os.path.split(PACKAGE)
    if os.path.isdir(PACKAGE):  # not when it was itself loaded from an archive, which Spark has then sent
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="ccdaspark-"), name), "zip", root, name)
        SparkSession.active().sparkContext.addPyFile(archive)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """`df.mapInArrow(function, schema)` for functions of this package, wherever the driver loaded it from."""
    _ship(df.sparkSession.sparkContext.applicationId)
    return df.mapInArrow(function, schema)


def map_groups(groups: GroupedData, function: Callable, schema: str) -> DataFrame:
    """`groups.applyInArrow(function, schema)` for functions of this package."""
    _ship(SparkSession.active().sparkContext.applicationId)
    return groups.applyInArrow(function, schema)


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about 4 MB of `text`, or one longer text, so arrays over them stay small."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
