"""The antihypertensive drug spreadsheet and the search terms built from it.

The sheet has a class column, name columns (generic, brand) and a free-text last column (notes) that
is dropped on load: it may mention other drugs, which must never become search terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccdaspark.functions.text import strip_ws

NAME_COLUMNS = ("generic", "brand")
DIURETIC_CLASS = "Diuretics"

# The sheet without its notes column, in SQL (DuckDB dialect) over a view named drug_class_sheet.
DRUG_CLASS_TABLE_SQL = """
SELECT sheet_row, drug_class, generic, brand FROM drug_class_sheet
"""

# Distinct lower-case search terms from the generic and brand columns.
DRUG_TERMS_SQL = """
SELECT DISTINCT term FROM (
  SELECT trim(split_part(lower(name), '*', 1), chr(32) || chr(9) || chr(10) || chr(13)) AS term
  FROM (SELECT generic AS name FROM drug_class_sheet UNION ALL SELECT brand FROM drug_class_sheet)
  WHERE name IS NOT NULL)
WHERE term <> ''
"""

# Search terms of the rows whose class is exactly 'Diuretics'.
DIURETIC_TERMS_SQL = """
SELECT DISTINCT term FROM (
  SELECT trim(split_part(lower(name), '*', 1), chr(32) || chr(9) || chr(10) || chr(13)) AS term
  FROM (SELECT generic AS name FROM drug_class_sheet WHERE drug_class = 'Diuretics'
        UNION ALL SELECT brand FROM drug_class_sheet WHERE drug_class = 'Diuretics')
  WHERE name IS NOT NULL)
WHERE term <> ''
"""


def drug_class_table(sheet: DataFrame) -> DataFrame:
    """Every sheet row with every column except the last, values unchanged."""
    return sheet.select(*sheet.columns[:-1])


def drug_terms(table: DataFrame, drug_class: str | None = None, keep_class: bool = False) -> DataFrame:
    """Distinct lower-case search terms from the name columns.

    Each non-NULL name is lower-cased, cut before its first '*' marker and trimmed; empty results are
    dropped. When `drug_class` is given only rows whose class equals it exactly contribute. With
    `keep_class` the result is distinct `(drug_class, term)` pairs instead of terms.
    """
    if drug_class is not None:
        table = table.where(F.col("drug_class") == F.lit(drug_class))
    names = F.explode(F.array(*[F.col(c) for c in NAME_COLUMNS]))
    cols = ["drug_class"] if keep_class else []
    terms = (
        table.select(*cols, names.alias("name"))
        .where(F.col("name").isNotNull())
        .select(*cols, strip_ws(F.substring_index(F.lower("name"), "*", 1)).alias("term"))
        .where(F.col("term") != "")
    )
    return terms.distinct()


def drug_names(table: DataFrame) -> DataFrame:
    """Each name in the sheet with the drug it stands for: distinct (term, drug), both cleaned as in `drug_terms`.

    A drug goes by its generic name, or by its brand where it has none, so both names of a row give one drug.
    """
    clean = lambda c: strip_ws(F.substring_index(F.lower(c), "*", 1))
    has_generic = F.coalesce(strip_ws(F.col("generic")) != "", F.lit(False))
    drug = clean(F.when(has_generic, F.col("generic")).otherwise(F.col("brand")))
    names = table.select(drug.alias("drug"), F.explode(F.array(*[clean(F.col(c)) for c in NAME_COLUMNS])).alias("term"))
    return names.where("term <> '' and drug <> ''").select("term", "drug").distinct()


def diuretic_terms(table: DataFrame) -> DataFrame:
    """Search terms of the diuretic class only (class compared exactly, case and spaces included)."""
    return drug_terms(table, DIURETIC_CLASS)


def read_drug_sheet_csv(spark, path: str) -> DataFrame:
    """Read the drug spreadsheet saved as CSV with a header row; every column is text.

    The columns keep the sheet's order, so `drug_class_table` can drop the last one as for the table
    form. A `sheet_row` number is added in front from the file position of each row.
    """
    sheet = spark.read.option("header", True).option("inferSchema", False).csv(path)
    numbered = sheet.withColumn("sheet_row", F.monotonically_increasing_id() + 1)
    return numbered.select("sheet_row", *sheet.columns)
