"""Whole jobs: written tables, reruns, incremental refresh, streaming restarts and population reports."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ccdaspark import queries
from ccdaspark.corpus import Corpus
from ccdaspark.operators import cda
from ccdaspark.operators.clinical import ROLE_TITLES
from ccdaspark.plans import assessment
from ccdaspark.sources import keyed
from ccdaspark.sources.tables import read_table
from ccdaspark.streaming import ingest
from helpers import norm, record_titles_with_tables, rows_of

ASSESSMENT = ["pt_id", "sbp", "dbp", "sbp_goal", "dbp_goal", "at_goal", "rule_count", "rule_codes"]


def test_assessment_run_one_row_per_patient(spark, small_dir, tmp_path):
    out = assessment.htn_assessment_run(spark, small_dir, str(tmp_path))
    c = Corpus(spark, small_dir)
    assert out.count() == c.patient_ids.count() == out.select("pt_id").distinct().count()
    recs = c.recommendations.groupBy("pt_id").count()
    joined = out.join(recs, "pt_id", "left").select("rule_count", F.coalesce("count", F.lit(0)).alias("n"))
    assert joined.where("rule_count != n").count() == 0
    assert os.path.isdir(os.path.join(str(tmp_path), "patient_cards"))


def test_incremental_refresh_equals_full_run(spark, medium_dir, tmp_path):
    landed = spark.read.parquet(os.path.join(medium_dir, "ccda_documents.parquet"))
    sheet = spark.read.parquet(os.path.join(medium_dir, "drug_class_sheet.parquet"))
    cutoff = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")
    state = str(tmp_path / "state")
    assessment.initial_state(spark, state, landed.where(F.col("received_at") < cutoff), sheet)
    refreshed = assessment.refresh_state(spark, state, landed.where(F.col("received_at") >= cutoff), sheet)
    full = Corpus(spark, landed=landed, drug_sheet_df=sheet).assessment
    assert rows_of(refreshed, ASSESSMENT) == rows_of(full, ASSESSMENT)
    again = assessment.refresh_state(spark, state, landed.limit(0), sheet)
    assert rows_of(again, ASSESSMENT) == rows_of(full, ASSESSMENT)


def test_as_of_after_everything_equals_full_run(spark, small_dir):
    full = Corpus(spark, small_dir, as_of=dt.date(2025, 1, 1)).assessment
    late = dt.date(2100, 1, 1)
    everything = Corpus(spark, small_dir, as_of=dt.date(2025, 1, 1), received_before=late, obs_before=late).assessment
    assert rows_of(everything, ASSESSMENT) == rows_of(full, ASSESSMENT)


def test_recommendation_changes_are_one_sided(spark, small_dir):
    changes = assessment.recommendation_changes(spark, small_dir)
    early = {(r["pt_id"], r["rule_code"]) for r in Corpus(
        spark, small_dir, as_of=dt.date(2022, 1, 1), received_before=dt.date(2022, 1, 1),
        obs_before=dt.date(2022, 1, 1)).recommendations.collect()}
    late = {(r["pt_id"], r["rule_code"]) for r in Corpus(
        spark, small_dir, as_of=dt.date(2025, 1, 1), received_before=dt.date(2025, 1, 1),
        obs_before=dt.date(2025, 1, 1)).recommendations.collect()}
    got = {(r["pt_id"], r["rule_code"], r["change"]) for r in changes.collect()}
    assert got == {(p, c, "added") for p, c in late - early} | {(p, c, "removed") for p, c in early - late}


@pytest.mark.parametrize("stop_at", ["current", "parsed", "assessment"])
def test_incremental_refresh_completes_after_a_stop(spark, small_dir, tmp_path, monkeypatch, stop_at):
    landed = spark.read.parquet(os.path.join(small_dir, "ccda_documents.parquet"))
    sheet = spark.read.parquet(os.path.join(small_dir, "drug_class_sheet.parquet"))
    cutoff = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")
    state, later = str(tmp_path), landed.where(F.col("received_at") >= cutoff)
    assessment.initial_state(spark, state, landed.where(F.col("received_at") < cutoff), sheet)
    upsert = keyed.upsert

    def stopping(rows, base, *rest):
        if base.endswith(stop_at):
            raise RuntimeError("stopped")
        return upsert(rows, base, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(keyed, "upsert", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            assessment.refresh_state(spark, state, later, sheet)
    refreshed = assessment.refresh_state(spark, state, later, sheet)
    assert rows_of(refreshed, ASSESSMENT) == rows_of(Corpus(spark, landed=landed, drug_sheet_df=sheet).assessment, ASSESSMENT)
    files = sorted(glob.glob(f"{state}/**/*.parquet", recursive=True))
    assessment.refresh_state(spark, state, later, sheet)
    assert sorted(glob.glob(f"{state}/**/*.parquet", recursive=True)) == files


def test_refresh_parses_changed_documents_only(spark, small_dir, tmp_path, monkeypatch):
    """A patient's new document is assessed with the others, which are not parsed again."""
    landed = spark.read.parquet(os.path.join(small_dir, "ccda_documents.parquet"))
    sheet = spark.read.parquet(os.path.join(small_dir, "drug_class_sheet.parquet"))
    paths = Corpus(spark, landed=landed).documents.groupBy("pt_id").agg(F.count("*").alias("n"), F.max("doc_path").alias("path")).where("n > 1")
    path = paths.orderBy("pt_id").first().path
    state, read = str(tmp_path), []
    assessment.initial_state(spark, state, landed.where(F.col("doc_path") != path), sheet)
    for parse in ("parse_documents", "ingest_documents"):
        def noted(rows, *rest, call=getattr(cda, parse), **more):
            read.extend(r.doc_path for r in rows.select("doc_path").collect())
            return call(rows, *rest, **more)
        monkeypatch.setattr(cda, parse, noted)
    refreshed = assessment.refresh_state(spark, state, landed.where(F.col("doc_path") == path), sheet)
    assert read == [path]
    assert rows_of(refreshed, ASSESSMENT) == rows_of(Corpus(spark, landed=landed, drug_sheet_df=sheet).assessment, ASSESSMENT)


def test_refresh_by_one_document_writes_its_bucket_only(spark, small_dir, tmp_path):
    """A patient's only document turns out to be unusable, so the patient leaves the assessment."""
    landed = spark.read.parquet(os.path.join(small_dir, "ccda_documents.parquet"))
    sheet = spark.read.parquet(os.path.join(small_dir, "drug_class_sheet.parquet"))
    state = str(tmp_path)
    before = assessment.initial_state(spark, state, landed, sheet)
    single = Corpus(spark, landed=landed).documents.groupBy("pt_id").agg(F.count("*").alias("n"), F.min("doc_path").alias("path")).where("n = 1").first()
    worse = landed.where(F.col("doc_path") == single.path).limit(1).withColumn("xml", F.lit("cut off")).withColumn(
        "received_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))
    expected = [r for r in rows_of(before, ASSESSMENT) if r[ASSESSMENT.index("pt_id")] != single.pt_id]
    assert rows_of(assessment.refresh_state(spark, state, worse, sheet), ASSESSMENT) == expected
    for table in ("current", "assessment"):
        assert len(glob.glob(f"{state}/{table}/rows/update=1/bucket=*")) == 1 < len(glob.glob(f"{state}/{table}/rows/update=0/bucket=*"))


def _split_landing(spark, source_dir, target_dir, parts):
    """Copy the landing table into `parts` files in an order unrelated to arrival."""
    df = spark.read.parquet(os.path.join(source_dir, "ccda_documents.parquet"))
    df = df.withColumn("_part", F.abs(F.hash("doc_path", "received_at")) % parts)
    folders = []
    for i in range(parts):
        path = os.path.join(target_dir, f"part{i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def _move_into(folder, table_dir):
    os.makedirs(table_dir, exist_ok=True)
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.rename(os.path.join(folder, name), os.path.join(table_dir, f"{os.path.basename(folder)}-{name}"))


def test_stream_ingest_survives_restart(spark, small_dir, tmp_path):
    staging, data = str(tmp_path / "staging"), str(tmp_path / "data")
    table = os.path.join(data, "ccda_documents.parquet")
    parts = _split_landing(spark, small_dir, staging, 3)
    out = str(tmp_path / "out")
    _move_into(parts[0], table)
    ingest.ingest_stream(spark, data, out, max_files_per_trigger=1)
    for p in parts[1:]:
        _move_into(p, table)
    ingest.ingest_stream(spark, data, out, max_files_per_trigger=1)
    ingest.ingest_stream(spark, data, out, max_files_per_trigger=1)
    c = Corpus(spark, small_dir)
    cols = ["doc_path", "pt_id", "source_system", "received_at", "effective_ts", "section_count"]
    assert rows_of(ingest.ingested(spark, out), cols) == rows_of(c.documents, cols)
    assert rows_of(ingest.rejected(spark, out), ["doc_path", "reason"]) == rows_of(c.rejects, ["doc_path", "reason"])
    assert rows_of(ingest.latest_readings(spark, out), ["pt_id", "obs_ts", "sbp", "dbp"]) == \
        rows_of(c.latest_bp, ["pt_id", "obs_ts", "sbp", "dbp"])


def test_rows_that_land_in_two_batches_count_once(spark, small_dir, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    rows = spark.read.parquet(os.path.join(small_dir, "ccda_documents.parquet")).coalesce(1)
    for _ in range(2):
        rows.write.mode("append").parquet(os.path.join(data, "ccda_documents.parquet"))
    ingest.ingest_stream(spark, data, out, max_files_per_trigger=1)
    alerts = ingest.bp_alerts(spark, out)
    assert alerts.count() == alerts.select("doc_path", "obs_ts").distinct().count() > 0
    cols = ["pt_id", "obs_ts", "sbp", "dbp"]
    assert rows_of(ingest.latest_readings(spark, out), cols) == rows_of(Corpus(spark, small_dir).latest_bp, cols)


def test_a_batch_reads_the_tables_of_vital_signs_only(spark, small_dir, tmp_path, monkeypatch):
    found = record_titles_with_tables(monkeypatch)
    ingest.process_batch(read_table(spark, small_dir, "ccda_documents"), 0, str(tmp_path))
    assert found == [{ROLE_TITLES["vitals"]}]


def test_stream_alerts_and_counts(spark, small_dir, tmp_path):
    alerts = ingest.streaming_bp_alerts(spark, small_dir, str(tmp_path / "a"))
    c = Corpus(spark, small_dir)
    per_doc = c.bp_readings.where(F.col("obs_ts").isNotNull()).groupBy("doc_path", "pt_id", "obs_ts").agg(
        F.avg(F.when(F.col("vital_name") == "Systolic BP", F.col("value"))).alias("sbp"),
        F.avg(F.when(F.col("vital_name") == "Diastolic BP", F.col("value"))).alias("dbp"))
    expected = per_doc.where(F.col("sbp").isNotNull() & F.col("dbp").isNotNull()
                             & ((F.col("sbp") >= 140) | (F.col("dbp") >= 90)))
    assert rows_of(alerts, ["doc_path", "obs_ts", "sbp", "dbp"]) == rows_of(expected, ["doc_path", "obs_ts", "sbp", "dbp"])

    counts = ingest.streaming_document_counts(spark, small_dir, str(tmp_path / "c"))
    landed = pd.read_parquet(os.path.join(small_dir, "ccda_documents.parquet"))
    expected_landed = landed.assign(day=landed.received_at.dt.date).groupby(
        ["day", landed.source_system.fillna("<null>")], dropna=False).size()
    got = {(r["day"], r["source_system"] or "<null>"): r["landed"] for r in counts.collect()}
    assert got == {k: v for k, v in expected_landed.items()}
    assert counts.where("usable + rejected != landed").count() == 0


def test_identity_clusters_match_union_find(spark, small_dir):
    c = Corpus(spark, small_dir)
    got = {r["pt_id"]: (r["cluster_id"], r["cluster_size"]) for r in queries.patient_identity_clusters(
        spark, small_dir).collect()}
    ids = [r["pt_id"] for r in c.patient_ids.collect()]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for r in c.demographics_extract.collect():
        f, l, b = r["first_name"], r["last_name"], r["birth_date"]
        if f is None or l is None or b is None:
            continue
        key = (f.strip().lower(), l.strip().lower(), b)
        if key[0] and key[1]:
            by_key.setdefault(key, []).append(r["pt_id"])
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    assert got == expected


def test_approximate_counts_are_close(spark, small_dir):
    approx = {(r["source_system"], r["month"]): (r["documents"], r["patients"])
              for r in queries.approx_distinct_patients(spark, small_dir).collect()}
    docs = Corpus(spark, small_dir).documents.where(F.col("effective_ts").isNotNull()).withColumn(
        "month", F.trunc(F.to_date("effective_ts"), "month"))
    exact = {(r["source_system"], r["month"]): (r["d"], r["p"]) for r in docs.groupBy("source_system", "month").agg(
        F.count(F.lit(1)).alias("d"), F.countDistinct("pt_id").alias("p")).collect()}
    assert approx.keys() == exact.keys()
    for k, (d, p) in exact.items():
        assert approx[k][0] == d
        assert abs(approx[k][1] - p) <= max(1, 0.06 * p)


def test_percentiles_are_actual_values_near_the_rank(spark, small_dir):
    c = Corpus(spark, small_dir)
    got = queries.approx_bp_percentiles(spark, small_dir).collect()
    rows = c.latest_bp.join(c.demographics.select("pt_id", "age_years"), "pt_id", "left").collect()
    for r in got:
        def group(age):
            return "unknown" if age is None else ("65 and over" if age >= 65 else "under 65")
        members = [x for x in rows if group(x["age_years"]) == r["age_group"]]
        assert r["patients"] == len(members)
        for col, q in (("sbp", 0.5), ("sbp", 0.9), ("dbp", 0.5), ("dbp", 0.9)):
            values = sorted(x[col] for x in members)
            v = r[f"{col}_p{int(q * 100)}"]
            assert v in values
            import math
            rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - rank) <= max(1, 0.01 * len(values)) for k in ranks)


def test_assessment_agrees_with_recommendations(spark, small_dir):
    c = Corpus(spark, small_dir)
    recs: dict[str, list] = {}
    for r in c.recommendations.orderBy("pt_id", "seq").collect():
        recs.setdefault(r["pt_id"], []).append(r["rule_code"])
    status = {r["pt_id"]: r for r in c.goal_status.collect()}
    for r in c.assessment.collect():
        codes = recs.get(r["pt_id"], [])
        assert r["rule_count"] == len(codes) and r["rule_codes"] == ",".join(codes)
        s = status[r["pt_id"]]
        assert (r["sbp"], r["dbp"], r["sbp_goal"], r["dbp_goal"], r["at_goal"]) == \
            (s["sbp"], s["dbp"], s["sbp_goal"], s["dbp_goal"], s["at_goal"])


def test_population_reports_agree_with_patient_rows(spark, small_dir):
    c = Corpus(spark, small_dir)
    n = c.patient_ids.count()
    by_rule: dict[int, set] = {}
    for r in c.recommendations.collect():
        by_rule.setdefault(r["rule_no"], set()).add(r["pt_id"])
    counts = {r["rule_no"]: (r["rule_code"], r["patients"], r["share"]) for r in queries.rule_fire_counts(
        spark, small_dir).collect()}
    assert sorted(counts) == list(range(1, 32))
    for no, (_, patients, share) in counts.items():
        assert patients == len(by_rule.get(no, ()))
        assert share == pytest.approx(patients / n)
    feats = {r["pt_id"]: r for r in c.features.collect()}
    status = {r["pt_id"]: r for r in c.goal_status.collect()}
    gender = {r["pt_id"]: r["gender"] for r in c.demographics.collect()}
    expected: dict[tuple, list] = {}
    for pid, f in feats.items():
        if f["hx_htn"] and status[pid]["at_goal"] is not None:
            age = f["age_years"]
            group = "unknown" if age is None else ("65 and over" if age >= 65 else "under 65")
            e = expected.setdefault((group, gender.get(pid), f["race"]), [0, 0, 0])
            e[0] += 1
            e[1] += bool(status[pid]["at_goal"])
            e[2] += bool(f["on_htn_meds"])
    got = {(r["age_group"], r["gender"], r["race"]): [r["patients"], r["at_goal_patients"], r["on_meds_patients"]]
           for r in queries.bp_control_by_group(spark, small_dir).collect()}
    assert got == expected


def test_bmi_change_and_code_conflicts_by_brute_force(spark, small_dir):
    c = Corpus(spark, small_dir)
    readings: dict[str, list] = {}
    for r in c.latest_bmi.select("pt_id").collect():
        readings[r["pt_id"]] = []
    for r in c.bmi_pivot_full.where("n_bmi > 0").collect():
        readings.setdefault(r["pt_id"], []).append((r["obs_ts"], r["bmi"]))
    expected = {}
    for pid, rs in readings.items():
        if len(rs) >= 2:
            rs.sort()
            expected[pid] = (rs[0][1], rs[-1][1], round(rs[-1][1] - rs[0][1], 9), len(rs))
    got = {r["pt_id"]: (r["first_bmi"], r["last_bmi"], round(r["bmi_change"], 9), r["n_readings"])
           for r in queries.bmi_change(spark, small_dir).collect()}
    assert got == expected

    groups: dict[tuple, set] = {}
    for r in c.medications.collect():
        name = (r["generic_name"] or "").strip().lower()
        codes = ",".join(r["rxnorm"])
        if name and codes:
            groups.setdefault((r["pt_id"], name), set()).add(codes)
    expected_conflicts = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got_conflicts = {(r["pt_id"], r["name"]): list(r["code_lists"])
                     for r in queries.medication_code_conflicts(spark, small_dir).collect()}
    assert got_conflicts == expected_conflicts


def test_results_out_of_range(spark):
    from test_documents import corpus, doc, section
    from ccdaspark.operators import clinical, population
    # Made-up laboratory rows covering each range form and unreadable values.
    rows = [
        "<td>LDL</td><td>01/02/2020</td><td>164.9</td><td>mg/dL</td><td>&lt;100</td>",
        "<td>eGFR</td><td>01/02/2020</td><td>54.3</td><td>mL/min</td><td>&gt;60</td>",
        "<td>Potassium</td><td>01/02/2020</td><td>3.2</td><td>mmol/L</td><td>3.5-5.1</td>",
        "<td>Sodium</td><td>01/02/2020</td><td>140</td><td>mmol/L</td><td>135 - 145</td>",
        "<td>Potassium</td><td>01/01/2020</td><td>9.9</td><td>mmol/L</td><td>3.5-5.1</td>",
        "<td>Glucose</td><td>01/02/2020</td><td>pending</td><td>mg/dL</td><td>70-99</td>",
        "<td>Ratio</td><td>01/02/2020</td><td>30</td><td>mg/g</td><td>&lt;30</td>",
        "<td>Other</td><td>01/02/2020</td><td>5</td><td>x</td><td>see note</td>",
    ]
    body = section("Results", ["Test", "Date", "Value", "Units", "Reference Range"], rows)
    c = corpus(spark, [("/p/a.xml", doc(body=body))])
    out = population.results_out_of_range(clinical.results_with_range(c.accepted))
    got = {(r["test"], r["status"]) for r in out.collect()}
    assert got == {("LDL", "high"), ("eGFR", "low"), ("Potassium", "low"), ("Ratio", "high")}
