"""Tables kept current by key: what an update changes, repeats and leaves alone."""

from __future__ import annotations

import glob
import os

from helpers import rows_of
from ccdaspark.sources import keyed, landing
from ccdaspark.streaming import ingest

SCHEMA = "name string, at int, note string, n long"


def put(spark, base, rows, update):
    keyed.upsert(spark.createDataFrame(rows, SCHEMA), base, SCHEMA, "name", ["at", "note"], update, count="n", buckets=8)


def held(spark, base, **when):
    return {r["name"]: tuple(r)[1:] for r in keyed.read_keyed(spark, base, SCHEMA, **when).collect()}


def test_small_update_leaves_other_buckets(spark, tmp_path):
    base = str(tmp_path / "table")
    assert held(spark, base) == {}
    put(spark, base, [(f"k{i}", 1, "first", 1) for i in range(100)] + [(None, 1, None, 1), ("k3", 1, None, 1)], 0)
    before = keyed.buckets_of(spark, base)
    put(spark, base, [("k3", 2, None, 1), ("k3", 0, "late", 1)], 1)
    after = keyed.buckets_of(spark, base)
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert len(glob.glob(f"{base}/rows/update=1/bucket=*")) == 1
    now = held(spark, base)
    assert now["k3"] == (2, None, 4) and now["k4"] == (1, "first", 1) and now[None] == (1, None, 1) and len(now) == 101
    assert held(spark, base, before=1)["k3"] == (1, "first", 2)


def test_repeated_and_unfinished_updates(spark, tmp_path):
    base = str(tmp_path / "table")
    put(spark, base, [("a", 1, "x", 1), ("b", 1, "x", 1)], 0)
    put(spark, base, [("a", 2, "y", 1)], 1)
    done = held(spark, base)
    put(spark, base, [("a", 2, "y", 1)], 1)
    assert held(spark, base) == done == {"a": (2, "y", 2), "b": (1, "x", 1)}
    # An update that stopped before its list of buckets was complete is not seen, and is done over.
    os.remove(f"{base}/lists/update=1/_SUCCESS")
    assert held(spark, base)["a"] == (1, "x", 1)
    put(spark, base, [("a", 2, "y", 1)], 1)
    assert held(spark, base) == done
    put(spark, base, [], 2)
    assert held(spark, base) == done


def test_current_documents_are_written_once(spark, odd_dir, tmp_path):
    columns = ["doc_path", "xml", "received_at", "source_system", "version_count"]
    landed = spark.read.parquet(os.path.join(odd_dir, "ccda_documents.parquet"))
    out = str(tmp_path / "out")
    first = rows_of(ingest.document_current(spark, odd_dir, out), columns)
    files = sorted(glob.glob(f"{out}/current/**/*.parquet", recursive=True))
    assert first == rows_of(landing.document_current(landed), columns)
    assert rows_of(ingest.document_current(spark, odd_dir, out), columns) == first
    assert sorted(glob.glob(f"{out}/current/**/*.parquet", recursive=True)) == files


def test_corrected_document_moves_its_readings(spark, tmp_path):
    """The second version names another patient, and an older one lands last. The documents are made up for the test."""
    text = lambda patient, value: (
        f'<ClinicalDocument xmlns="urn:hl7-org:v3"><recordTarget><patientRole><id extension="{patient}"/></patientRole></recordTarget>'
        '<component><structuredBody><component><section><title>Vital Signs</title><text><table><thead><tr><th>Name</th><th>Date</th><th>Value</th></tr>'
        f'</thead><tbody><tr><td>Systolic BP</td><td>2020-01-02</td><td>{value}</td></tr><tr><td>Diastolic BP</td><td>2020-01-02</td><td>70</td></tr>'
        '</tbody></table></text></section></component></structuredBody></component></ClinicalDocument>')
    out = str(tmp_path)
    for i, (day, patient, value) in enumerate([(2, "p1", 150), (3, "p2", 160), (1, "p3", 170)]):
        batch = spark.sql(f"select 'd' doc_path, timestamp_ntz'2021-01-0{day}' received_at, 's' source_system").selectExpr(
            "*", f"'{text(patient, value)}' xml")
        ingest.process_batch(batch, i, out)
        if i == 0:
            assert [(r.pt_id, r.sbp) for r in ingest.latest_readings(spark, out).collect()] == [("p1", 150)]
    assert [(r.pt_id, r.sbp) for r in ingest.latest_readings(spark, out).collect()] == [("p2", 160)]
    assert [(r.pt_id, r.sbp) for r in ingest.bp_alerts(spark, out).collect()] == [("p2", 160)]
    assert ingest.current_documents(spark, out).first()["version_count"] == 3
