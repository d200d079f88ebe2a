"""Code tables used to decode demographics and to label history flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CDC race codes and their labels.
RACE_LABELS = {
    "1002-5": "American Indian or Alaska Native",
    "2028-9": "Asian",
    "2054-5": "Black or African American",
    "2076-8": "Native Hawaiian or Other Pacific Islander",
    "2106-3": "White",
}

# CDC ethnicity codes and their labels.
ETHNICITY_LABELS = {
    "2186-5": "Not Hispanic or Latino",
    "2135-2": "Hispanic or Latino",
}


def decode(code: Column, labels: dict[str, str]) -> Column:
    """Replace a known code by its label; other values pass through and NULL stays NULL."""
    lookup = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, code), code)
