"""Parse C-CDA XML once per document into a nested row, and validate it.

`parse_documents` reads every current document with a single `from_xml` call whose schema names only
the parts the jobs use: the header effective time, the record target's patient, and every section's
title and narrative tables. Sections inside other sections are cut out of the text first and laid side by side
(`side_by_side`), so one flat schema reads them however deep they nest. The parsed row keeps all sections in document
order (a parent before the sections nested in it) together with their depth, so later operators explode plain arrays
and never touch XML again.

A document is accepted when its text is well-formed XML whose root is `ClinicalDocument` in namespace
`urn:hl7-org:v3` and whose `recordTarget/patientRole` has a first `id` with a non-empty `extension`.
Every other document gets exactly one reason: `empty`, `malformed`, `no_patient_role` or
`no_patient_id`. A bad document never fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccdaspark.functions.columns import once
from ccdaspark.functions.dates import hl7_date, hl7_ts
from ccdaspark.functions.text import clean_text, join_pieces, strip_tags

_CELL = "struct<_VALUE: array<string>, _rowspan: string, content: array<string>>"
_ROW = f"struct<th: array<string>, td: array<{_CELL}>>"
_ROWS = f"struct<tr: array<{_ROW}>>"
_TABLE = f"struct<thead: {_ROWS}, tfoot: {_ROWS}, tbody: array<{_ROWS}>, tr: array<{_ROW}>>"
_PATIENT = (
    "struct<name: array<struct<given: array<string>, family: array<string>>>, "
    "administrativeGenderCode: struct<_code: string>, birthTime: struct<_value: string>, "
    "raceCode: struct<_code: string>, ethnicGroupCode: struct<_code: string>>"
)

# The start of a root in the HL7 v3 default namespace, after an optional byte-order mark and any XML declaration,
# processing instructions (such as a stylesheet), comments and document type; and the end of the document, where comments
# and processing instructions may follow the root, which may also be a single empty tag.
_ATTRIBUTES = r"(?:\s+[\w:.-]+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*"
_ROOT_START = (
    r"(?s)^\ufeff?\s*((<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^\[>]*(?:\[[^\]]*\])?\s*>)\s*)*"
    rf"<ClinicalDocument{_ATTRIBUTES}\s+xmlns\s*=\s*[\"']urn:hl7-org:v3[\"']"
)
_AFTER_ROOT = r"\s*((<!--.*?-->|<\?.*?\?>)\s*)*$"
_ROOT_END = rf"(?s)</ClinicalDocument\s*>{_AFTER_ROOT}"
_EMPTY_ROOT = rf"{_ROOT_START}{_ATTRIBUTES}\s*/>{_AFTER_ROOT}"
_UNREAD = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"
# A root whose names carry a prefix for the HL7 namespace; group 1 is the prefix.
_PREFIXED_ROOT = r"<([\w.-]+):ClinicalDocument\s(?:[^>]*\s)?xmlns:\1\s*=\s*[\"']urn:hl7-org:v3[\"']"
# A whole table, or the tag of other markup that may hold one.
_TABLE_OR_WRAPPER = r"(?s)(<table[\s>].*?</table\s*>)|</?(?:list|item|paragraph|content)(?:\s[^>]*)?>"
_WRAPPED_TABLE = r"<(?:item|paragraph|content)(?:\s[^>]*+)?+>[^<]*+<table[\s>]"
# A table that does not directly follow the start of the section's text or another table. Patterns that begin with a few fixed
# characters are found several times faster than others, so this one comes before the search for wrapped tables.
_LATER_TABLE = r"<table(?<!(?:<text>|</table>)\s{0,99}<table)"
# The tags of sections, and text in which such a tag means nothing.
_SECTION_START = rf"<section{_ATTRIBUTES}\s*>"
_EMPTY_SECTION = rf"<section({_ATTRIBUTES})\s*/>"
_SECTION_MARK = rf"(?s){_SECTION_START}|</section\s*>|<!--.*?-->|<!\[CDATA\[.*?\]\]>"

_PATIENT_ROLE = f"struct<id: array<struct<_extension: string>>, patient: {_PATIENT}>"
_RAW_ROW_TYPE = "array<struct<value: string, rowspan: int>>"


_SECTION = f"title: string, text: struct<table: array<{_TABLE}>>"
# The `from_xml` schema of a document with its outer sections; the corrupt-record column must come last.
_DOCUMENT = (
    "struct<effectiveTime: struct<_value: string>, "
    f"recordTarget: array<struct<patientRole: array<{_PATIENT_ROLE}>>>, "
    f"component: struct<structuredBody: struct<component: array<struct<section: struct<{_SECTION}>>>>>, "
    "_corrupt_record: string>"
)
# Sections that `side_by_side` has laid out.
_LAID_OUT = f"struct<section: array<struct<_no: int, _depth: int, {_SECTION}>>, _corrupt_record: string>"
# XML parsers refuse elements nested about a thousand deep. Documents with more sections than this are read in two parts.
_MANY_SECTIONS = 200


def readable(xml: Column) -> Column:
    """A document's text in the form that the schemas here read.

    Names lose their prefix for the HL7 namespace. Tables inside lists, paragraphs and the
    like move up to the section's text, in their order. The characters < and & written as entities get escaped once more, so that they stay
    distinct from the markup in elements that are read as strings; `decoded` restores them.
    """
    def unprefixed(xml: Column) -> Column:
        prefix = F.regexp_extract(xml, _PREFIXED_ROOT, 1)
        names = F.concat(F.lit("(?<=</?)"), prefix, F.lit(r":|(?<=\sxmlns):"), prefix, F.lit(r"(?=\s*=)"))
        return F.when(xml.contains(":ClinicalDocument") & (prefix != ""), F.regexp_replace(xml, names, F.lit(""))).otherwise(xml)

    def unwrapped(xml: Column) -> Column:
        wrapped = (xml.rlike("<list") & xml.contains("<table")) | (xml.rlike(_LATER_TABLE) & xml.rlike(_WRAPPED_TABLE))
        return F.when(wrapped, F.regexp_replace(xml, _TABLE_OR_WRAPPER, "$1")).otherwise(xml)

    def escaped(xml: Column) -> Column:
        replaced = lambda amp, lt: F.regexp_replace(F.regexp_replace(xml, amp, "&amp;amp;"), lt, "&amp;lt;")
        numbered = replaced("&(?:amp|#0*38|#x0*26);", "&(?:lt|#0*60|#x0*3[cC]);")
        return F.when(xml.contains("&#"), numbered).when(xml.contains("&"), replaced("&amp;", "&lt;")).otherwise(xml)

    return once(once(unprefixed(xml), unwrapped), escaped)


def decoded(c: Column) -> Column:
    """A value read from `readable` text, with its characters < and & restored."""
    return F.replace(F.replace(c, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def element_text(c: Column) -> Column:
    """Text of an element read as a string: markup of any child elements removed, trimmed, blank as NULL."""
    return clean_text(decoded(strip_tags(c)))


def section_pieces(xml: Column) -> Column:
    """The text of a document after each tag of a section, with how deep it lies: 0 outside all sections.

    A piece that follows a start tag begins with a new one, which carries the number and depth of its section. NULL when
    some section has only one of its tags.
    """
    starts, ends = (lambda m: m.startswith("<section")), (lambda m: m.startswith("</section"))

    def step(state: Column, mark: Column) -> Column:
        no = state["no"] + F.when(starts(mark), 1).otherwise(0)
        depth = state["depth"] + F.when(starts(mark), 1).when(ends(mark), -1).otherwise(0)
        return F.struct(no.alias("no"), depth.alias("depth"), F.concat(state["all"], F.array(F.struct(no.alias("no"), depth.alias("depth")))).alias("all"))

    def part(x: Column, i: Column) -> Column:
        tag = F.format_string('</section><section no="%d" depth="%d">', x["place"]["no"], x["place"]["depth"])
        before = F.when(starts(x["mark"]), tag).when(ends(x["mark"]), "").otherwise(x["mark"])
        return F.struct(x["place"]["depth"].alias("depth"), i.alias("i"), F.concat(before, x["piece"]).alias("text"))

    def placed(cut: Column) -> Column:
        marks, pieces = cut["marks"], cut["pieces"]
        none = F.array().cast("array<struct<no: int, depth: int>>")
        places = F.aggregate(marks, F.struct(F.lit(0).alias("no"), F.lit(0).alias("depth"), none.alias("all")), step, lambda s: s["all"])
        after = F.slice(pieces, F.lit(2), F.size(marks))
        parts = F.transform(F.arrays_zip(marks.alias("mark"), places.alias("place"), after.alias("piece")), part)
        first = F.struct(F.lit(0).alias("depth"), F.lit(-1).alias("i"), F.get(pieces, F.lit(0)).alias("text"))
        balanced = F.size(F.filter(marks, starts)) == F.size(F.filter(marks, ends))
        return F.when(balanced, F.concat(F.array(first), parts))

    def cut(xml: Column) -> Column:
        return F.struct(F.regexp_extract_all(xml, F.lit(_SECTION_MARK), F.lit(0)).alias("marks"), F.split(xml, _SECTION_MARK, -1).alias("pieces"))

    return once(once(F.regexp_replace(xml, _EMPTY_SECTION, "<section$1></section>"), cut), placed)


def side_by_side(xml: Column) -> Column:
    """The sections of a document, at any depth, as siblings that each hold what is their own, with number and depth.

    A piece of text between two tags belongs to the innermost open section. Ordered by depth and then by place, the
    pieces of one section follow each other, because any other section of its depth begins with a tag of its own.
    """
    inside = F.array_sort(F.filter(section_pieces(xml), lambda p: p["depth"] > 0))
    return F.concat(F.lit("<sections><section>"), F.array_join(F.transform(inside, lambda p: p["text"]), ""), F.lit("</section></sections>"))


def without_sections(xml: Column) -> Column:
    """A document without its sections."""
    return F.array_join(F.transform(F.filter(section_pieces(xml), lambda p: p["depth"] == 0), lambda p: p["text"]), "")


def read_documents(rows: DataFrame, schema: str, sections: str | None = None) -> DataFrame:
    """Parse column `xml` (as `readable` gives it) by `schema` into `d`, and its sections side by side into `laid_out` where
    they nest, or are so many that a parser might refuse them. Without `sections`, their schema, only the latter are read.

    Both parses sit in generators (explode of a one-element array): filters on their results are not pushed below a
    generator, so Catalyst cannot copy the parse into them and run it twice.
    """
    read = lambda xml, schema: F.explode(F.array(F.from_xml(xml, schema, _OPTIONS)))
    xml, many = F.col("xml"), F.col("section_tags") > _MANY_SECTIONS
    parsed = rows.withColumn("section_tags", F.coalesce(section_tags(xml), F.lit(0))).select(
        "*", read(F.when(many, F.coalesce(without_sections(xml), xml)).otherwise(xml), schema).alias("d"))
    apart = many
    if sections:
        outer = F.size(_or_empty(_outer_sections(F.col("d")), f"array<struct<section: struct<{_SECTION}>>>"))
        apart = many | (F.col("d._corrupt_record").isNull() & (F.col("section_tags") > outer))
    return parsed.select("*", read(F.when(apart, side_by_side(xml)), sections or "struct<_corrupt_record: string>").alias("laid_out"))


def _or_empty(c: Column, type_: str) -> Column:
    return F.coalesce(c, F.array().cast(type_))


def _rows_of(table: Column) -> Column:
    """All `tr` of a table in document order: thead, tfoot, tbody groups, then rows directly in table."""
    t = f"array<{_ROW}>"
    return F.concat(
        _or_empty(table["thead"]["tr"], t),
        _or_empty(table["tfoot"]["tr"], t),
        _or_empty(F.flatten(F.transform(table["tbody"], lambda b: _or_empty(b["tr"], t))), t),
        _or_empty(table["tr"], t),
    )


def _cell(td: Column) -> Column:
    """A data cell: its own text pieces joined, else its content children's text, else NULL."""
    span = td["_rowspan"].try_cast("int")
    return F.struct(
        decoded(F.coalesce(join_pieces(td["_VALUE"]), join_pieces(F.transform(td["content"], strip_tags)))).alias("value"),
        F.when(span >= 1, span).otherwise(F.lit(1)).alias("rowspan"),
    )


def _table(table: Column, i: Column) -> Column:
    rows = _rows_of(table)
    header_row = F.get(F.filter(rows, lambda r: F.size(_or_empty(r["th"], "array<string>")) > 0), 0)
    data_rows = F.filter(rows, lambda r: F.size(_or_empty(r["td"], f"array<{_CELL}>")) > 0)
    return F.struct(
        (i + 1).alias("table_no"),
        F.transform(_or_empty(header_row["th"], "array<string>"), element_text).alias("headers"),
        F.transform(data_rows, lambda r: F.transform(r["td"], _cell)).alias("rows"),
    )


def _section(sec: Column, depth: Column, i: Column, titles: Sequence[str] | None) -> Column:
    title, tables = element_text(sec["title"]), sec["text"]["table"]
    if titles is not None:
        tables = F.when(title.isin(*titles), tables)
    return F.struct(
        depth.alias("depth"),
        title.alias("title"),
        F.transform(_or_empty(tables, f"array<{_TABLE}>"), _table).alias("tables"),
        (i + 1).alias("section_no"),
    )


def _outer_sections(doc: Column) -> Column:
    return F.filter(doc["component"]["structuredBody"]["component"], lambda c: c["section"].isNotNull())


def _sections(doc: Column, laid_out: Column, titles: Sequence[str] | None = None) -> Column:
    """All sections in document order: those laid out side by side, else the outer ones. Only those of `titles` get tables."""
    ordered = F.array_sort(F.filter(laid_out["section"], lambda s: s["_no"].isNotNull()), lambda a, b: a["_no"] - b["_no"])
    return F.when(laid_out.isNotNull(), F.transform(ordered, lambda s, i: _section(s, s["_depth"], i, titles))) \
        .otherwise(F.transform(_outer_sections(doc), lambda c, i: _section(c["section"], F.lit(1), i, titles)))


# Ids and birth times are kept as written, so values keep their surrounding spaces; other text is trimmed later.
_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_corrupt_record"}

# The parts of a document its validation reads: the record target's patient role ids.
_VALIDATION_SCHEMA = (
    "struct<recordTarget: array<struct<patientRole: array<struct<id: array<struct<_extension: string>>>>>>, "
    "_corrupt_record: string>"
)


def _validation(role_type: str) -> tuple[Column, Column, Column]:
    """(first patient role, its first id's extension, reject reason or NULL) of a document that `read_documents` has read."""
    doc, text = F.col("d"), F.col("xml")
    roles = F.flatten(F.transform(doc["recordTarget"], lambda r: _or_empty(r["patientRole"], role_type)))
    role = F.get(roles, 0)
    ext = decoded(F.get(role["id"], 0)["_extension"])
    blank = text.isNull() | ~text.rlike(r"\S")
    one_end = lambda c: F.size(F.split(c, "</ClinicalDocument", 3)) == 2
    one_root = F.when(one_end(text), True).otherwise(one_end(F.regexp_replace(text, _UNREAD, "")))
    whole = text.rlike(_ROOT_START) & text.rlike(_ROOT_END) & one_root
    well_formed = doc["_corrupt_record"].isNull() & F.col("laid_out._corrupt_record").isNull() & (whole | text.rlike(_EMPTY_ROOT))
    reason = (
        F.when(blank, F.lit("empty"))
        .when(~well_formed, F.lit("malformed"))
        .when(role.isNull(), F.lit("no_patient_role"))
        .when(ext.isNull() | (ext == ""), F.lit("no_patient_id"))
    )
    return role, ext, reason


def document_reasons(rows: DataFrame) -> DataFrame:
    """Every input row with its reject reason (NULL when usable), by the same checks as the full parse.

    Only the record target's patient-role ids are declared in the schema, so the parser converts far
    less than for the full document; the text is still read to its end, so a truncated or malformed
    document is rejected exactly as by `parse_documents`.
    """
    role_type = "array<struct<id: array<struct<_extension: string>>>>"
    checked = read_documents(rows.select(F.struct("*").alias("row"), readable(F.col("xml")).alias("xml")), _VALIDATION_SCHEMA)
    _, _, reason = _validation(role_type)
    return checked.select("row.*", reason.alias("reason"))


def section_tags(xml: Column) -> Column:
    """Number of sections by their start tags, outside comments and character data."""
    read = F.when(xml.contains("<!"), F.regexp_replace(xml, _UNREAD, "")).otherwise(xml)
    return F.regexp_count(read, F.lit(r"<section[\s/>]"))


def ingest_documents(current: DataFrame, with_patient: bool = False) -> DataFrame:
    """Validation and header fields of each current document, from a schema without narrative tables.

    Gives the same reason, pt_id, effective_ts and section_count as `parse_documents` (and, with
    `with_patient`, the same `demo` struct), while the parser converts only the ids, the header time
    and optionally the patient element; sections are counted by their start tags. For jobs that need nothing else.
    """
    role = (f"struct<id: array<struct<_extension: string>>, patient: {_PATIENT}>" if with_patient
            else "struct<id: array<struct<_extension: string>>>")
    schema = (
        "struct<effectiveTime: struct<_value: string>, "
        f"recordTarget: array<struct<patientRole: array<{role}>>>, _corrupt_record: string>"
    )
    rows = current.select("doc_path", "source_system", "received_at", readable(F.col("xml")).alias("xml"))
    parsed, doc = read_documents(rows, schema), F.col("d")
    first_role, ext, reason = _validation(f"array<{role}>")
    return parsed.select(
        "doc_path", "source_system", "received_at", reason.alias("reason"),
        F.when(reason.isNull(), ext).alias("pt_id"),
        hl7_ts(doc["effectiveTime"]["_value"]).alias("effective_ts"),
        F.col("section_tags").cast("int").alias("section_count"),
        *([_demo(first_role["patient"]).alias("demo")] if with_patient else []),
    )


def _demo(patient: Column) -> Column:
    """Demographic fields of the record target's own patient element."""
    name = F.get(patient["name"], 0)
    return F.struct(
        element_text(F.get(name["given"], 0)).alias("first_name"),
        element_text(F.get(name["family"], 0)).alias("last_name"),
        clean_text(decoded(patient["administrativeGenderCode"]["_code"])).alias("gender"),
        clean_text(decoded(patient["raceCode"]["_code"])).alias("race_code"),
        clean_text(decoded(patient["ethnicGroupCode"]["_code"])).alias("ethnicity_code"),
        decoded(patient["birthTime"]["_value"]).alias("birth_time"),
        hl7_date(patient["birthTime"]["_value"]).alias("birth_date"),
    )


def parse_documents(current: DataFrame, extra: tuple[str, ...] = (), titles: Sequence[str] | None = None) -> DataFrame:
    """One parsed row per current document, accepted or not, with its reject reason.

    Columns: doc_path, source_system, received_at, reason (NULL when accepted), pt_id, effective_ts,
    section_count, demo (struct of patient fields) and sections (array of section structs with
    section_no, depth, title and tables; each table has table_no, headers and raw rows of cells).
    Columns named in `extra` are carried through unchanged. For jobs that need the tables of certain sections only, `titles`
    names these: all other sections have an empty list of tables.
    """
    rows = current.select("doc_path", "source_system", "received_at", *extra, readable(F.col("xml")).alias("xml"))
    parsed, doc = read_documents(rows, _DOCUMENT, _LAID_OUT), F.col("d")
    role, ext, reason = _validation(f"array<{_PATIENT_ROLE}>")
    sections = _or_empty(_sections(doc, F.col("laid_out"), titles), sections_type())
    return parsed.select(
        "doc_path", "source_system", "received_at", *extra,
        reason.alias("reason"),
        F.when(reason.isNull(), ext).alias("pt_id"),
        hl7_ts(doc["effectiveTime"]["_value"]).alias("effective_ts"),
        F.size(sections).alias("section_count"),
        _demo(role["patient"]).alias("demo"),
        sections.alias("sections"),
    )


def sections_type() -> str:
    """Type of the parsed `sections` column."""
    return ("array<struct<depth: int, title: string, tables: array<struct<table_no: int, "
            f"headers: array<string>, rows: array<{_RAW_ROW_TYPE}>>>, section_no: int>>")


# The columns of `parse_documents`.
PARSED = (
    "doc_path string, source_system string, received_at timestamp_ntz, reason string, pt_id string, effective_ts timestamp_ntz, "
    "section_count int, demo struct<first_name: string, last_name: string, gender: string, race_code: string, "
    f"ethnicity_code: string, birth_time: string, birth_date: date>, sections {sections_type()}"
)
