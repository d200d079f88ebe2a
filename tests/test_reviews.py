"""Folder import, corrections and pooled charts against plain Python, on the copy with odd rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ccdaspark.corpus import Corpus
from ccdaspark.operators import cda, identity, sections
from ccdaspark.operators.clinical import ROLE_TITLES
from ccdaspark.plans import reviews
from ccdaspark.sources.tables import read_table
from helpers import record_titles_with_tables


def rows_by_text(spark, texts):
    """Patient id and table rows of each text that is usable, each read as a document of its own."""
    docs = spark.createDataFrame([(str(i), "s", t) for i, t in enumerate(texts)], "doc_path string, source_system string, xml string")
    parsed = cda.parse_documents(docs.withColumn("received_at", F.lit("2020-01-01").cast("timestamp_ntz"))).where("reason is null").persist()
    found = {texts[int(r.doc_path)]: Counter() for r in parsed.select("doc_path").collect()}
    for r in sections.section_rows(parsed).collect():
        found[texts[int(r.doc_path)]][r.pt_id, r.title, tuple(r.headers), tuple(r.cells)] += 1
    return found


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_document_corrections(spark, data_root, tmp_path, folder_name):
    data = os.path.join(data_root, folder_name)
    landed = defaultdict(list)
    for r in read_table(spark, data, "ccda_documents").collect():
        landed[r.doc_path].append((r.received_at, r.xml))
    landed = {path: rows for path, rows in landed.items() if len(rows) > 1}
    entries = rows_by_text(spark, sorted({x for rows in landed.values() for _, x in rows if x}))
    expected = {}
    for path, rows in landed.items():
        versions = []
        for at, xml in sorted((r for r in rows if r[1] in entries), key=lambda r: (r[0], r[1].encode())):
            if not versions or versions[-1][1] != xml:
                versions.append((at, xml))
        for no, ((_, old), (at, new)) in enumerate(zip(versions, versions[1:]), 2):
            for entry in entries[old].keys() | entries[new].keys():
                if entries[new][entry] != entries[old][entry]:
                    expected[path, no, at, *entry] = entries[new][entry] - entries[old][entry]
    got = reviews.document_corrections(spark, data, str(tmp_path)).collect()
    assert {(r[0], r[1], r[2], r[3], r[4], tuple(r[5]), tuple(r[6])): r[7] for r in got} == expected
    assert len(got) == len(expected)


def test_identity_merge_impact(spark, small_dir, tmp_path):
    own = Corpus(spark, small_dir)
    clusters = {r.pt_id: r for r in identity.patient_identity_clusters(own.patient_ids, own.demographics_extract).collect()}
    # The pooled run on documents whose texts name the person's one id.
    landed, docs = read_table(spark, small_dir, "ccda_documents"), own.documents.select("doc_path", "pt_id")
    names = spark.createDataFrame([(p, c.cluster_id) for p, c in clusters.items()], "pt_id string, cluster_id string")
    ids = docs.join(names, "pt_id")
    renamed = own.current.join(ids, "doc_path").withColumn("xml", F.replace("xml", F.concat(F.lit('extension="'), "pt_id", F.lit('"')),
                                                                             F.concat(F.lit('extension="'), "cluster_id", F.lit('"'))))
    pooled = Corpus(spark, landed=renamed.select(*landed.columns), drug_sheet_df=own.drug_sheet)
    fired = lambda corpus: {(r.pt_id, r.rule_code) for r in corpus.recommendations.collect()}
    alone, together = fired(own), fired(pooled)
    rules = {code for _, code in alone | together}
    expected = {(c.cluster_id, p, code, "gained" if (c.cluster_id, code) in together else "lost") for p, c in clusters.items()
                if c.cluster_size > 1 for code in rules if ((p, code) in alone) != ((c.cluster_id, code) in together)}
    assert {tuple(r) for r in reviews.identity_merge_impact(spark, small_dir, str(tmp_path)).collect()} == expected
    assert spark.read.parquet(str(tmp_path / "pooled_assessment")).count() == len({c.cluster_id for c in clusters.values()})


def test_merge_impact_reads_the_tables_that_rules_use(spark, small_dir, tmp_path, monkeypatch):
    found = record_titles_with_tables(monkeypatch)
    reviews.identity_merge_impact(spark, small_dir, str(tmp_path))
    assert found == [{ROLE_TITLES[role] for role in ("problems", "vitals", "medications")}]
