"""Documents whose structure is unusual: very deep, broken, or written in ways that only an XML parser expects."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ElementTree

import pytest
from pyspark.sql import functions as F

from ccdaspark.corpus import Corpus
from ccdaspark.functions.dates import chart_ts, hl7_ts
from ccdaspark.operators import cda
from ccdaspark.streaming import ingest

ROLE = '<recordTarget><patientRole><id extension="7"/></patientRole></recordTarget>'
BODY = "<component><structuredBody>{}</structuredBody></component>"
TABLE = "<table><thead><tr><th>A</th></tr></thead><tbody><tr><td>{}</td></tr></tbody></table>"


def document(sections: str) -> str:
    return f'<ClinicalDocument xmlns="urn:hl7-org:v3">{ROLE}{BODY.format(sections)}</ClinicalDocument>'


def nested(depth: int) -> str:
    inner = ""
    for i in reversed(range(depth)):
        inner = f"<component><section><title>T{i}</title><text>{TABLE.format(i)}</text>{inner}</section></component>"
    return inner


def landed(spark, texts: dict[str, str]):
    rows = [(k, t, dt.datetime(2020, 1, 1), "s") for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_path string, xml string, received_at timestamp_ntz, source_system string")


def test_sections_at_any_depth_and_garbage(spark, tmp_path):
    # The broken texts are made up for the test.
    texts = {"deep": document(nested(500)), "unclosed": "<section>" * 500, "cut": document(nested(300))[:-40],
             "crossed": document(nested(300)).replace("</title>", "</tilte>", 1), "plain": document(nested(1))}
    rows = landed(spark, texts)
    corpus = Corpus(spark, landed=rows)
    found = {(r.doc_path, r.section_no): (r.depth, r.title, r.table_count) for r in corpus.section_catalog.collect()}
    assert found == {("deep", i + 1): (i + 1, f"T{i}", 1) for i in range(500)} | {("plain", 1): (1, "T0", 1)}
    assert {(r.section_no, r.cells[0]) for r in corpus.section_rows.where("doc_path = 'deep'").collect()} == {(i + 1, str(i)) for i in range(500)}
    rejects = {"unclosed": "malformed", "cut": "malformed", "crossed": "malformed"}
    assert {r.doc_path: r.reason for r in corpus.rejects.collect()} == rejects
    short = {r.doc_path: (r.reason, r.section_count) for r in cda.ingest_documents(rows).collect() if r.doc_path not in rejects}
    assert short == {"deep": (None, 500), "plain": (None, 1)}
    rows.write.parquet(str(tmp_path / "ccda_documents.parquet"))
    assert ingest.document_stream_ingest(spark, str(tmp_path), str(tmp_path / "out")).count() == 2


def test_own_text_around_nested_sections(spark):
    inner = f"<component><section><title>Inner</title><text>{TABLE.format('i')}</text></section></component>"
    comment = "<!-- <section> is no section here -->"
    texts = {
        "late title": f"<component><section>{inner}<title>Outer</title>{comment}<text>{TABLE.format('o')}</text></section></component>",
        "two inside": f"<component><section><title>Outer</title>{inner}{inner}</section></component><component><section/></component>",
        "data": f"<component><section code='>'><title><![CDATA[</section>]]></title>{inner}</section></component>",
    }
    corpus = Corpus(spark, landed=landed(spark, {k: document(t) for k, t in texts.items()}))
    found = {k: [] for k in texts}
    for r in corpus.section_catalog.orderBy("doc_path", "section_no").collect():
        found[r.doc_path].append((r.depth, r.title, r.table_count))
    assert found["late title"] == [(1, "Outer", 1), (2, "Inner", 1)]
    assert found["two inside"] == [(1, "Outer", 0), (2, "Inner", 1), (2, "Inner", 1), (1, None, 0)]
    assert [(d, n) for d, _, n in found["data"]] == [(1, 0), (2, 1)]


def test_tables_inside_paragraphs(spark):
    wrapped = f"<component><section><title>T</title><text><paragraph>See <content>{TABLE.format('x')}</content></paragraph></text></section></component>"
    corpus = Corpus(spark, landed=landed(spark, {"a": document(wrapped)}))
    assert [r.cells for r in corpus.section_rows.collect()] == [["x"]]


@pytest.mark.parametrize("start,end", [
    ('<!DOCTYPE ClinicalDocument [<!ENTITY made "up">]><ClinicalDocument xmlns="urn:hl7-org:v3">', "</ClinicalDocument>"),
    ('<ClinicalDocument note="a > b" xmlns="urn:hl7-org:v3">', "</ClinicalDocument>"),
    ("<ClinicalDocument classCode='DOC'\n xmlns = 'urn:hl7-org:v3' >", "</ClinicalDocument ><!-- end -->"),
])
def test_roots_that_a_parser_accepts(spark, start, end):
    text = start + ROLE + end
    assert ElementTree.fromstring(text).tag == "{urn:hl7-org:v3}ClinicalDocument"
    rows = landed(spark, {"a": text, "no role": start + end})
    assert {r.doc_path: r.reason for r in cda.ingest_documents(rows).collect()} == {"a": None, "no role": "no_patient_role"}


def test_empty_roots(spark):
    rows = landed(spark, {"v3": '<ClinicalDocument xmlns="urn:hl7-org:v3" code="x"/>', "other": "<ClinicalDocument/>"})
    assert {r.doc_path: r.reason for r in cda.ingest_documents(rows).collect()} == {"v3": "no_patient_role", "other": "malformed"}


def test_times_that_do_not_exist(spark):
    texts = ["01/05/2019 10:20:60", "01/05/2019 10:20:59", "01/05/2019 24:00", "02/29/2019"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(chart_ts(F.col("t"))).collect()]

    def parsed(text):
        for layout in ("%m/%d/%Y %H:%M:%S", "%m/%d/%Y %H:%M", "%m/%d/%Y"):
            try:
                value = dt.datetime.strptime(text, layout)
            except ValueError:
                continue
            return None if text.endswith(":60") else value
        return None

    assert found == [parsed(t) for t in texts] == [None, dt.datetime(2019, 1, 5, 10, 20, 59), None, None]
    assert spark.range(1).select(hl7_ts(F.lit("20230617123060"))).first()[0] == dt.datetime(2023, 6, 17)
