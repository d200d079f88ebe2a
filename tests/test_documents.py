"""Document parsing, validation and table cutting on small hand-made documents.

Every document here is made up for the test: invented names, ids and readings.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ccdaspark.corpus import Corpus
from ccdaspark.operators import cda
from helpers import frame_rows, rows_of

HEAD = '<?xml version="1.0" encoding="UTF-8"?>\n<ClinicalDocument xmlns="urn:hl7-org:v3">'


def doc(pt_id="0000000042", body="", patient=None, effective="20230617"):
    patient = patient if patient is not None else (
        "<patient><name><given>Ana</given><given>Lu</given><family>Tester</family></name>"
        '<administrativeGenderCode code="F"/><birthTime value="19550101"/>'
        '<raceCode code="2054-5"/><ethnicGroupCode nullFlavor="UNK"/></patient>')
    ident = f'<id extension="{pt_id}"/>' if pt_id is not None else "<id/>"
    return (f'{HEAD}<effectiveTime value="{effective}"/><recordTarget><patientRole>{ident}{patient}'
            f"</patientRole></recordTarget><component><structuredBody>{body}</structuredBody></component>"
            "</ClinicalDocument>")


def section(title, headers, rows, nested=""):
    head = "".join(f"<th>{h}</th>" for h in headers)
    body = "".join(f"<tr>{r}</tr>" for r in rows)
    return (f"<component><section><title>{title}</title><text><table><thead><tr>{head}</tr></thead>"
            f"<tbody>{body}</tbody></table></text>{nested}</section></component>")


def landed(spark, docs):
    rows = [(path, xml, dt.datetime(2024, 1, 1, 8) + dt.timedelta(minutes=i), "src01")
            for i, (path, xml) in enumerate(docs)]
    return spark.createDataFrame(rows, "doc_path string, xml string, received_at timestamp_ntz, source_system string")


def corpus(spark, docs):
    return Corpus(spark, landed=landed(spark, docs), drug_sheet_df=spark.createDataFrame(
        [(1, "Diuretics", "Chlorthalidone", None, "n")],
        "sheet_row bigint, drug_class string, generic string, brand string, notes string"))


def test_cells_are_cleaned_one_value_per_td(spark):
    cells = ["<td>x &amp; y</td>", "<td>a<br/>b</td>", "<td><content>x</content></td>", "<td/>", "<td></td>",
             "<td> </td>", "<td>  padded  </td>"]
    body = section("Notes", [f"h{i}" for i in range(len(cells))], ["".join(cells)])
    c = corpus(spark, [("/p/a.xml", doc(body=body))])
    values = [r["value"] for r in c.section_cells.orderBy("cell_no").collect()]
    assert values == ["x & y", "a b", "x", None, None, None, "padded"]


def test_rowspan_rows_follow_the_header_width(spark):
    rows = ['<td>x</td><td rowspan="3">S</td><td>y</td>', '<td rowspan="2"></td><td>z</td>', "<td>d</td>",
            "<td>e</td><td>f</td>"]
    c = corpus(spark, [("/p/a.xml", doc(body=section("Encounters", ["a", "b", "c"], rows)))])
    got = [r["cells"] for r in c.section_rows.orderBy("row_no").collect()]
    assert got == [["x", "S", "y"], [None, None, "z"], [None, None, "d"], ["e", "f", None]]


def test_rejects_get_one_reason_each(spark):
    no_role = f"{HEAD}<recordTarget/></ClinicalDocument>"
    docs = [
        ("/p/empty.xml", "   "),
        ("/p/pipe.xml", "MSH|^~\\&|LAB|X"),
        ("/p/truncated.xml", doc()[:-40]),
        ("/p/norole.xml", no_role),
        ("/p/noid.xml", doc(pt_id=None)),
        ("/p/blankid.xml", doc(pt_id="")),
        ("/p/otherns.xml", doc().replace('xmlns="urn:hl7-org:v3"', 'xmlns="urn:other"')),
        ("/p/good.xml", doc()),
    ]
    c = corpus(spark, docs)
    reasons = {r["doc_path"]: r["reason"] for r in c.rejects.collect()}
    assert reasons == {
        "/p/empty.xml": "empty", "/p/pipe.xml": "malformed", "/p/truncated.xml": "malformed",
        "/p/norole.xml": "no_patient_role", "/p/noid.xml": "no_patient_id", "/p/blankid.xml": "no_patient_id",
        "/p/otherns.xml": "malformed",
    }
    assert [r["pt_id"] for r in c.documents.collect()] == ["0000000042"]


def test_null_xml_is_empty(spark):
    rows = [("/p/null.xml", None, dt.datetime(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "doc_path string, xml string, received_at timestamp_ntz, source_system string")
    c = Corpus(spark, landed=df)
    assert [(r["doc_path"], r["reason"]) for r in c.rejects.collect()] == [("/p/null.xml", "empty")]


def test_last_matching_section_wins_at_any_depth(spark):
    empty_results = "<component><section><title>Results</title></section></component>"
    nested = section("Results", ["Test", "Date", "Value", "Units"],
                     ["<td>eGFR</td><td>01/02/2020</td><td>&lt;5</td><td>mL/min</td>"])
    parent = f"<component><section><title>Labs</title>{nested}</section></component>"
    c = corpus(spark, [("/p/a.xml", doc(body=empty_results + parent))])
    got = [(r["test"], r["value_text"], r["value_num"], r["result_ts"]) for r in c.results.collect()]
    assert got == [("eGFR", "<5", 5.0, dt.datetime(2020, 1, 2))]
    catalog = [(r["section_no"], r["depth"], r["title"]) for r in c.section_catalog.orderBy("section_no").collect()]
    assert catalog == [(1, 1, "Results"), (2, 1, "Labs"), (3, 2, "Results")]


def test_missing_section_gives_no_rows_not_another_documents(spark):
    vitals = section("Vital Signs", ["Name", "Date", "Value"],
                     ["<td>Systolic BP</td><td>01/05/2019</td><td>142 mm[Hg]</td>"])
    c = corpus(spark, [("/p/a.xml", doc(body=vitals)), ("/p/b.xml", doc(pt_id="0000000007"))])
    assert [r["pt_id"] for r in c.vitals.collect()] == ["0000000042"]


def test_demographics_come_from_the_record_target_only(spark):
    relative = ("<component><section><title>Family History</title><entry><subject><birthTime value=\"19070101\"/>"
                '<administrativeGenderCode code="M"/></subject></entry></section></component>')
    c = corpus(spark, [("/p/a.xml", doc(body=relative))])
    r = c.demographics_extract.collect()[0]
    assert (r["first_name"], r["last_name"], r["gender"], r["race_code"], r["ethnicity_code"]) == \
        ("Ana", "Tester", "F", "2054-5", None)
    assert r["birth_date"] == dt.date(1955, 1, 1)


@pytest.mark.parametrize("text,expected", [
    ("01/05/2019", dt.datetime(2019, 1, 5)), ("1/5/2019", dt.datetime(2019, 1, 5)),
    ("2019-01-05", dt.datetime(2019, 1, 5)), ("01/05/2019 14:30", dt.datetime(2019, 1, 5, 14, 30)),
    ("20190105", dt.datetime(2019, 1, 5)), (" 01/05/2019 ", dt.datetime(2019, 1, 5)),
    ("unknown", None), ("00/00/0000", None), ("", None), ("02/30/2019", None),
])
def test_chart_dates(spark, text, expected):
    from pyspark.sql import functions as F
    from ccdaspark.functions.dates import chart_ts
    got = spark.createDataFrame([(text,)], "t string").select(chart_ts(F.col("t")).alias("ts")).collect()[0]["ts"]
    assert got == expected


def test_section_table_keys_repeated_and_blank_headers(spark):
    body = section("Encounters", ["Date", "Date", "", "Type"], ["<td>1</td><td>2</td><td>3</td><td>4</td>"])
    c = corpus(spark, [("/p/a.xml", doc(body=body))])
    from ccdaspark.operators.sections import section_table
    fields = section_table(c.accepted, "Encounters").collect()[0]["fields"]
    assert fields == {"Date": "1", "Date_2": "2", "col3": "3", "Type": "4"}


def test_section_table_keys_never_repeat(spark):
    body = section("Encounters", ["Date", "Date", "Date_2", "col4", ""], ["<td>1</td><td>2</td><td>3</td><td>4</td><td>5</td>"])
    c = corpus(spark, [("/p/a.xml", doc(body=body))])
    from ccdaspark.operators.sections import section_table
    fields = section_table(c.accepted, "Encounters").collect()[0]["fields"]
    assert fields == {"Date": "1", "Date_2": "2", "Date_2#3": "3", "col4": "4", "col5": "5"}


def test_validation_only_parse_agrees_with_full_parse(spark, odd_dir):
    from ccdaspark.operators.cda import document_reasons, parse_documents
    landed = spark.read.parquet(f"{odd_dir}/ccda_documents.parquet")
    full = {(r["doc_path"], r["received_at"], r["reason"]) for r in parse_documents(landed).collect()}
    light = {(r["doc_path"], r["received_at"], r["reason"]) for r in document_reasons(landed).collect()}
    assert full == light
    assert any(reason is not None for _, _, reason in light)


def test_header_only_ingest_counts_nested_sections(spark):
    from ccdaspark.operators.cda import ingest_documents
    inner = section("Results", ["Test"], ["<td>x</td>"])
    body = f"<component><section><title>Labs</title>{inner}</section></component>" + section("Vital Signs", ["a"], [])
    lc = landed(spark, [("/p/a.xml", doc(body=body)), ("/p/b.xml", doc(body=""))])
    got = {r["doc_path"]: r["section_count"] for r in ingest_documents(lc).collect()}
    assert got == {"/p/a.xml": 3, "/p/b.xml": 0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_patient_only_parse_agrees_with_full_parse(spark, data_root, folder):
    import os
    from ccdaspark import queries
    path = os.path.join(data_root, folder)
    c = Corpus(spark, path)
    cols = c.demographics_extract.columns
    assert sorted(map(repr, queries.demographics_extract(spark, path).select(*cols).collect())) == \
        sorted(map(repr, c.demographics_extract.collect()))
    cols = c.profile.columns
    assert sorted(map(repr, queries.patient_profile(spark, path).select(*cols).collect())) == \
        sorted(map(repr, c.profile.collect()))


def test_valid_documents_of_any_form_are_accepted(spark):
    plain = doc(pt_id=" 007 ")
    styled = plain.replace("?>\n", '?>\n<?xml-stylesheet type="text/xsl" href="CDA.xsl"?>\n<!-- note -->\n', 1)
    c = corpus(spark, [("/p/a.xml", styled + "\n<!-- the end -->\n")])
    assert c.rejects.count() == 0
    assert [r["pt_id"] for r in c.documents.collect()] == [" 007 "]


def test_sections_are_read_at_any_depth(spark):
    body = ""
    for level in range(12, 0, -1):
        body = section(f"Level {level}", ["a"], ["<td>x</td>"], nested=body)
    catalog = corpus(spark, [("/p/a.xml", doc(body=body)), ("/p/b.xml", None)]).section_catalog
    assert sorted((r["depth"], r["title"]) for r in catalog.collect()) == [(i, f"Level {i}") for i in range(1, 13)]


def test_a_prefix_for_the_namespace_changes_nothing(spark):
    import re
    plain = doc(body=section("Notes", ["a"], ["<td>1 &lt; 2</td>"]))
    prefixed = re.sub(r"<(/?)(\w)", r"<\1c:\2", plain).replace("xmlns=", "xmlns:c=")
    c = corpus(spark, [("/p/a.xml", plain), ("/p/b.xml", prefixed)])
    assert c.rejects.count() == 0
    cells = {r["doc_path"]: r["value"] for r in c.section_cells.collect()}
    assert cells == {"/p/a.xml": "1 < 2", "/p/b.xml": "1 < 2"}
    first, second = (r.asDict() | {"doc_path": None, "received_at": None} for r in c.demographics_extract.collect())
    assert first == second


def test_two_roots_are_malformed_and_a_commented_one_is_not(spark):
    from ccdaspark.operators.cda import document_reasons
    two = doc() + doc().split("\n", 1)[1]
    commented = doc().replace("<recordTarget>", "<!-- </ClinicalDocument> --><recordTarget>")
    rows = landed(spark, [("/p/two.xml", two), ("/p/comment.xml", commented)])
    assert {r["doc_path"]: r["reason"] for r in document_reasons(rows).collect()} == \
        {"/p/two.xml": "malformed", "/p/comment.xml": None}


def test_markup_and_entities_in_text_agree_with_an_xml_parser(spark):
    import model
    plain = "<table><thead><tr><th>{}</th></tr></thead><tbody><tr><td>{}</td></tr></tbody></table>"
    listed = f"<list><caption>c</caption><item>{plain.format('In &amp;lt; list', '<list><item>kept</item></list>')}</item></list>"
    text = (plain.format("WBC &lt;4 or &gt;10", "<content>a <content>b</content> &lt;c&gt;</content>") + listed
            + plain.format("<content>Last</content> &#60;one&#62;", "R&amp;D &amp;amp; &#38;"))
    body = f"<component><section><title>A &lt;b&gt; <i>C</i></title><text>{text}</text></section></component>"
    xml = doc(pt_id="a&amp;b", body=body)
    c = corpus(spark, [("/p/a.xml", xml)])
    want = model.Model(landed(spark, [("/p/a.xml", xml)]).toPandas(), None)
    assert [r["pt_id"] for r in c.documents.collect()] == ["a&b"]
    assert [r["title"] for r in c.section_catalog.collect()] == ["A <b> C"]
    assert [r["header"] for r in c.section_headers.orderBy("table_no").collect()] == \
        ["WBC <4 or >10", "In &lt; list", "Last <one>"]
    cells = ["doc_path", "section_no", "table_no", "row_no", "cell_no", "value", "rowspan"]
    assert rows_of(c.section_cells, cells) == frame_rows(want.section_cells(), cells)


def test_steps_of_preparing_a_text_are_not_repeated(spark):
    """Each step names the one before it several times; written out in full, the first would run dozens of times."""
    assert str(cda.readable(F.col("xml"))).count("urn:hl7-org:v3") <= 3


def test_tables_after_other_text_are_found(spark):
    table = "<table><thead><tr><th>Test</th></tr></thead><tbody><tr><td> {} </td></tr></tbody></table>"
    text = f"\n {table.format('first')}\n{table.format('second')}<paragraph>see {table.format('third')}</paragraph>"
    c = corpus(spark, [("/p/a.xml", doc(body=f"<component><section><title>Results</title><text>{text}</text></section></component>"))])
    assert [r["test"] for r in c.results.orderBy("table_no").collect()] == ["first", "second", "third"]


def test_sections_without_needed_tables_keep_their_place(spark):
    body = section("Results", ["Test"], ["<td>WBC</td>"]) + section("Problem List", ["Status"], ["<td>Active</td>"])
    parsed = cda.parse_documents(landed(spark, [("/p/a.xml", doc(body=body))]), titles=["Problem List"]).first()
    assert [(s.section_no, s.title, len(s.tables)) for s in parsed.sections] == [(1, "Results", 0), (2, "Problem List", 1)]
    assert parsed.section_count == 2
