"""Patient ids that likely denote one person: connected components of shared name and birth date.

Two ids are linked when a demographics row of each has equal non-NULL birth date and equal non-NULL
first and last names after trimming and lower-casing. Each id is linked only to the smallest id with the same
key. No pairs are formed, so a key shared by very many ids costs one grouped minimum rather than a quadratic blow-up, and
the number of rounds grows with the logarithm of the longest chain of ids (`operators.components`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccdaspark.functions.text import norm_name
from ccdaspark.operators.components import connected_components


def patient_identity_clusters(ids: DataFrame, extract: DataFrame) -> DataFrame:
    """One row per id with the smallest id of its component and the component size."""
    keyed = extract.select("pt_id", norm_name(F.col("first_name")).alias("first"), norm_name(F.col("last_name")).alias("last"), "birth_date") \
        .where((F.col("first") != "") & (F.col("last") != "") & F.col("birth_date").isNotNull()).distinct()
    key = ["first", "last", "birth_date"]
    links = keyed.join(keyed.groupBy(*key).agg(F.min("pt_id").alias("b")), key).select(F.col("pt_id").alias("a"), "b")
    found = connected_components(links)
    labels = ids.select("pt_id").join(found.withColumnRenamed("node", "pt_id"), "pt_id", "left") \
        .select("pt_id", F.coalesce("component", "pt_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("pt_id", "cluster_id", "cluster_size")
