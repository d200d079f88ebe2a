"""Sections and narrative tables of accepted documents.

Every operator here starts from parsed documents (`operators.cda.parse_documents`, accepted rows) and
explodes their nested arrays, so no shuffle happens: a document's sections, tables and cells stay in
the task that parsed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def section_catalog(docs: DataFrame, *keep: str) -> DataFrame:
    """Every section of every document, in document order, with depth, title and table count."""
    return (
        docs.select("doc_path", "pt_id", *keep, F.explode("sections").alias("s"))
        .select(
            "doc_path", "pt_id", *keep,
            F.col("s.section_no").alias("section_no"),
            F.col("s.depth").alias("depth"),
            F.col("s.title").alias("title"),
            F.size("s.tables").alias("table_count"),
        )
    )


def _tables(docs: DataFrame, *extra: str) -> DataFrame:
    return (
        docs.select("doc_path", "pt_id", *extra, F.explode("sections").alias("s"))
        .select("doc_path", "pt_id", *extra, F.col("s.section_no").alias("section_no"),
                F.col("s.title").alias("title"), F.explode("s.tables").alias("t"))
    )


def section_headers(docs: DataFrame) -> DataFrame:
    """Column headers of every table, per table and in order; tables without headers give no rows."""
    return (
        _tables(docs)
        .select("doc_path", "section_no", F.col("t.table_no").alias("table_no"),
                F.posexplode("t.headers").alias("pos", "header"))
        .select("doc_path", "section_no", "table_no", (F.col("pos") + 1).alias("header_no"), "header")
    )


def section_cells(docs: DataFrame) -> DataFrame:
    """Every data cell of every table that has headers, with row and cell positions and its row span."""
    rows = (
        _tables(docs)
        .where(F.size("t.headers") > 0)
        .select("doc_path", "section_no", F.col("t.table_no").alias("table_no"),
                F.posexplode("t.rows").alias("r", "row"))
    )
    return rows.select(
        "doc_path", "section_no", "table_no", (F.col("r") + 1).alias("row_no"),
        F.posexplode("row").alias("c", "cell"),
    ).select(
        "doc_path", "section_no", "table_no", "row_no", (F.col("c") + 1).alias("cell_no"),
        F.col("cell.value").alias("value"), F.col("cell.rowspan").alias("rowspan"),
    )


def fit_rows(headers: Column, rows: Column) -> Column:
    """Cut a table's cells into rows exactly as wide as its header, honoring row spans.

    Going down the rows, a cell with row span N covers its column in the next N-1 rows, where that
    column is NULL; a row's own cells fill the uncovered columns left to right, missing ones are NULL
    and surplus ones are dropped. Tables without any span take a direct positional path; the others
    fold over their rows carrying each column's remaining span.
    """
    n = F.size(headers)
    cols = F.sequence(F.lit(0), n - 1)

    def plain(row: Column) -> Column:
        return F.transform(cols, lambda c: F.get(row, c)["value"])

    def step(acc: Column, row: Column) -> Column:
        cover = acc["cover"]

        def pos(c: Column) -> Column:
            return c - F.size(F.filter(F.slice(cover, 1, c), lambda x: x > 0))

        values = F.transform(
            cols, lambda c: F.when(F.get(cover, c) > 0, F.lit(None).cast("string"))
            .otherwise(F.get(row, pos(c))["value"]))
        spans = F.transform(
            cols, lambda c: F.when(F.get(cover, c) > 0, F.get(cover, c) - 1)
            .otherwise(F.coalesce(F.get(row, pos(c))["rowspan"], F.lit(1)) - 1))
        return F.struct(spans.alias("cover"), F.concat(acc["out"], F.array(values)).alias("out"))

    start = F.struct(
        F.array_repeat(F.lit(0), n).alias("cover"),
        F.array().cast("array<array<string>>").alias("out"),
    )
    has_span = F.exists(rows, lambda r: F.exists(r, lambda c: c["rowspan"] > 1))
    folded = F.aggregate(rows, start, step, lambda acc: acc["out"])
    return F.when(has_span, folded).otherwise(F.transform(rows, plain))


def explode_rows(tables: DataFrame, *keep: str) -> DataFrame:
    """Rows of tables (column `t`) that have headers and data, fitted to the header width."""
    fitted = tables.where((F.size("t.headers") > 0) & (F.size("t.rows") > 0)).select(
        *keep, F.col("t.table_no").alias("table_no"), F.col("t.headers").alias("headers"),
        F.posexplode(fit_rows(F.col("t.headers"), F.col("t.rows"))).alias("r", "cells"),
    )
    return fitted.select(*keep, "table_no", (F.col("r") + 1).alias("row_no"), "headers", "cells")


def section_rows(docs: DataFrame, *keep: str) -> DataFrame:
    """Rows of every table of every section, fitted to the header width and stamped with the patient id."""
    rows = explode_rows(_tables(docs, *keep), "doc_path", "pt_id", *keep, "section_no", "title")
    return rows.select("doc_path", "pt_id", *keep, "section_no", "title", "table_no", "row_no", "headers", "cells")


def chosen_section(sections: Column, titles: Column) -> Column:
    """The last section, in document order, whose title is one of `titles` (case-sensitive); NULL if none."""
    return F.try_element_at(F.filter(sections, lambda s: F.array_contains(titles, s["title"])), F.lit(-1))


def select_section(docs: DataFrame, title: str | Column, *keep: str) -> DataFrame:
    """Per document, the chosen section (column `s`) for a title or an array column of titles."""
    titles = title if isinstance(title, Column) else F.array(F.lit(title))
    return docs.select("doc_path", "pt_id", *keep, chosen_section(F.col("sections"), titles).alias("s")) \
        .where(F.col("s").isNotNull())


def role_rows(docs: DataFrame, title: str | Column, *keep: str) -> DataFrame:
    """Fitted rows of the chosen section of each document: doc_path, pt_id, table_no, row_no, headers, cells."""
    tables = select_section(docs, title, *keep).select(
        "doc_path", "pt_id", *keep, F.explode("s.tables").alias("t"))
    return explode_rows(tables, "doc_path", "pt_id", *keep)


def section_select(docs: DataFrame, title: str = "Vital Signs") -> DataFrame:
    """Per document, the section_no of the last section titled `title`, with its number of fitted rows."""
    chosen = select_section(docs, title)
    fitted = F.aggregate(
        F.transform(
            F.filter(F.col("s.tables"), lambda t: (F.size(t["headers"]) > 0)),
            lambda t: F.size(t["rows"]),
        ),
        F.lit(0), lambda a, b: a + b,
    )
    return chosen.select("doc_path", "pt_id", F.col("s.section_no").alias("section_no"),
                         fitted.alias("row_count"))


def header_keys(headers: Column) -> Column:
    """Map keys for a header row: a repeated header gets '_2', '_3', ...; a NULL header 'col' + position.

    Keys are always unique: a key that would still repeat an earlier one gets '#' and its position.
    """
    idx = F.sequence(F.lit(1), F.size(headers))

    def key(i: Column) -> Column:
        h = F.get(headers, i - 1)
        seen = F.size(F.filter(F.slice(headers, 1, i), lambda x: x == h))
        return F.when(h.isNull(), F.concat(F.lit("col"), i.cast("string"))) \
            .when(seen > 1, F.concat(h, F.lit("_"), seen.cast("string"))).otherwise(h)

    named = F.transform(idx, key)
    # A suffixed name can still equal a header written that way ('Date', 'Date', 'Date_2'); a map with
    # a repeated key would fail the job, so a later repeat also gets '#' and its position.
    unique = F.transform(named, lambda k, i: F.when(
        F.size(F.filter(F.slice(named, 1, i), lambda x: x == k)) > 0,
        F.concat(k, F.lit("#"), (i + 1).cast("string"))).otherwise(k))
    return F.when(F.size(headers) > 0, unique).otherwise(F.array().cast("array<string>"))


def section_table(docs: DataFrame, title: str = "Encounters") -> DataFrame:
    """Rows of one named section stacked over all documents, as maps from header name to cell."""
    rows = role_rows(docs, title)
    return rows.select(
        "doc_path", "pt_id", "table_no", "row_no",
        F.map_from_arrays(header_keys(F.col("headers")), F.col("cells")).alias("fields"),
    )


def empty_cell_fill(rows: DataFrame, fill: str | None = "NA") -> DataFrame:
    """Section rows with every NULL cell replaced by `fill`; positions and other values unchanged."""
    value = F.lit(fill).cast("string")
    return rows.select(
        "doc_path", "section_no", "table_no", "row_no",
        F.transform("cells", lambda c: F.coalesce(c, value)).alias("cells"),
    )


def cell(headers: Column, cells: Column, name: str) -> Column:
    """The cell under the first header equal to `name`; NULL when the header is absent."""
    return F.get(cells, F.array_position(headers, F.lit(name)).cast("int") - 1)
