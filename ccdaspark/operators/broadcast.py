"""Size-checked broadcast of small lookup sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be shipped whole to every task.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast when it has at most `max_rows` rows; otherwise leave it to a shuffle join.

    The count runs one small job on the lookup side only, so the bound is proven for this run
    rather than assumed from the table's usual size.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
