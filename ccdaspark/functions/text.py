"""Text cleaning for values read from XML cells and spreadsheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space to remove at the edges of a text, including tabs and line breaks (Spark's trim only strips spaces).
_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(c, F.lit(_SPACE))


def clean_text(c: Column) -> Column:
    """Strip white space and turn an empty result into NULL."""
    s = strip_ws(c)
    return F.when(s != "", s)


def join_pieces(pieces: Column) -> Column:
    """Trim each text piece, drop empty ones and join the rest with one space; NULL if none remain.

    Most cells have one piece, which is taken as it is.
    """
    kept = F.filter(F.transform(pieces, strip_ws), lambda p: p != "")
    return F.when(F.size(pieces) > 1, F.when(F.size(kept) > 0, F.array_join(kept, " "))).otherwise(F.get(kept, F.lit(0)))


def strip_tags(c: Column) -> Column:
    """Drop markup from a fragment of inner XML, keeping its text."""
    return F.regexp_replace(c, r"<[^>]*>", "")


def digit_runs(c: Column) -> Column:
    """Every maximal run of digits, in order; an empty array for NULL or digit-free text."""
    return F.coalesce(F.regexp_extract_all(c, F.lit(r"(\d+)"), 1), F.array().cast("array<string>"))


def norm_name(c: Column) -> Column:
    """Trim and lower-case a name for whole-name matching."""
    return F.lower(strip_ws(c))
