"""Reports on care over time and record pages against plain Python over the clinical tables, on the copy with odd rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest
from ccdaspark import queries
from ccdaspark.corpus import Corpus
from ccdaspark.operators import care, pages, vitals
from ccdaspark.operators.patients import RECORD_PARTS

GOALS = {"hx_cvd", "hx_dm", "hx_ckd"}


@pytest.fixture(scope="module")
def corpus(spark, odd_dir):
    return Corpus(spark, odd_dir)


@pytest.fixture(scope="module")
def readings(corpus):
    found = defaultdict(list)
    for r in vitals.complete_readings(corpus.bp_pivot_full).collect():
        found[r.pt_id].append((r.obs_ts, r.sbp, r.dbp))
    return {p: sorted(rows) for p, rows in found.items()}


def test_recheck_adherence(spark, odd_dir, corpus, readings):
    flags = {r.pt_id: r for r in corpus.condition_flags.collect()}
    born = {r.pt_id: r.birth_date for r in corpus.demographics.collect()}
    expected = set()
    for p, rows in readings.items():
        f = flags[p]
        risk = any(f[g] for g in GOALS)
        for ts, sbp, dbp in rows:
            day = ts.date()
            old = born[p] is not None and (day - born[p]).days // 365 >= 65
            if sbp < (130 if risk or old else 120) and dbp < 80:
                code, months = ("DX_RECHECK_1Y" if f.hx_htn else "NODX_RECHECK_1Y"), 12
            elif f.hx_htn:
                code, months = ("DX_ABOVE_1M", 1) if sbp >= 140 or dbp >= 90 else ("DX_NEAR_RISK_1M", 1) if risk else ("DX_NEAR_3_6M", 6)
            else:
                code, months = ("NODX_STAGE2", 1) if sbp >= 140 or dbp >= 90 else ("NODX_STAGE1", 1) if sbp >= 130 or dbp >= 80 else ("NODX_ELEVATED", 6)
            due = (pd.Timestamp(day) + pd.DateOffset(months=months)).date()
            later = [t for t, _, _ in rows if t.date() > day]
            if later:
                status = "on_time" if later[0].date() <= due else "late"
            else:
                status = "missed" if due < dt.date(2025, 1, 1) else "open"
            expected.add((p, ts, code, due, later[0] if later else None, status))
    got = [tuple(r) for r in queries.recheck_adherence(spark, odd_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_time_to_bp_control(spark, odd_dir, corpus, readings):
    courses = defaultdict(list)
    for a in corpus.assessed.where("hx_htn").collect():
        ok = [(ts.date(), sbp < a.sbp_goal and dbp < a.dbp_goal) for ts, sbp, dbp in readings.get(a.pt_id, [])]
        off = [day for day, fine in ok if not fine]
        if off:
            at = [(day - off[0]).days for day, fine in ok if fine and day > off[0]]
            courses[a.on_htn_meds].append((at[0], True) if at else ((ok[-1][0] - off[0]).days, False))
    expected = {}
    for group, rows in courses.items():
        share = 1.0
        for day in sorted({d for d, seen in rows if seen}):
            at_risk, n = sum(d >= day for d, _ in rows), rows.count((day, True))
            share *= 1 - n / at_risk
            expected[group, day] = (at_risk, n, pytest.approx(share, abs=1e-12))
    got = {(r[0], r[1]): tuple(r)[2:] for r in queries.time_to_bp_control(spark, odd_dir).collect()}
    assert got == expected and got


def test_drug_class_gaps(spark, odd_dir, corpus):
    clean = lambda name: (name or "").lower().split("*")[0].strip()
    sheet = [(r.drug_class, clean(r.generic), clean(r.brand)) for r in corpus.drug_table.collect()]
    names = {short: {n for c, *both in sheet if c == full for n in both if n} for short, full in care.CLASS_NAMES.items()}
    names["thiazide"] = {n for _, *both in sheet if both[0] in care.THIAZIDES for n in both if n}
    meds = defaultdict(set)
    for r in corpus.medications.collect():
        meds[r.pt_id].add((r.generic_name or "").strip().lower())
    expected = {(r.pt_id, r.rule_code, g, any(meds[r.pt_id] & names[short] for short in g.split("/")))
                for r in corpus.recommendations.collect() for g in care.ASKED_GROUPS.get(r.rule_code, [])}
    got = [tuple(r) for r in queries.drug_class_gaps(spark, odd_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected and {r[3] for r in got} == {True, False}


def test_smoking_status(spark, small_dir):
    corpus = Corpus(spark, small_dir)
    written = {d.doc_path: d.effective_ts for d in corpus.documents.collect()}
    last = {}
    for r in corpus.section_catalog.where("title = 'Social History'").collect():
        last[r.doc_path] = max(r.section_no, last.get(r.doc_path, 0))
    best = {r.pt_id: None for r in corpus.documents.collect()}
    for r in corpus.section_rows.where("title = 'Social History'").collect():
        row = dict(zip(reversed(r.headers), reversed(r.cells)))
        if r.section_no == last[r.doc_path] and (row.get("Social History Element") or "").lower() == "smoking status" and row.get("Description") is not None:
            ts = written[r.doc_path]
            found = ((ts or dt.datetime.min, r.doc_path, r.table_no, r.row_no), row["Description"], ts)
            if best[r.pt_id] is None or found[0] > best[r.pt_id][0]:
                best[r.pt_id] = found

    def expected(b):
        text = b[1].lower() if b else ""
        return (b[1] if b else None, b[2] if b else None, "smoker" in text and not any(w in text for w in ("never", "former", "nonsmoker", "non-smoker")))

    got = {r.pt_id: tuple(r)[1:] for r in queries.smoking_status(spark, small_dir).collect()}
    assert got == {p: expected(b) for p, b in best.items()} and any(g[0] for g in got.values())


def test_record_pages_hold_every_row_once(spark, odd_dir, corpus):
    tables = {name: getattr(corpus, name) for name in RECORD_PARTS}
    found = sorted(pages.patient_record_pages(tables, 7).collect(), key=lambda r: (r.pt_id, r.page_no))
    parts, whole = list(RECORD_PARTS), defaultdict(list)
    sizes = defaultdict(list)
    for page in found:
        sizes[page.pt_id].append((page.page_no, len(page.rows)))
        whole[page.pt_id] += [(parts.index(r.section), r.doc_path, r.table_no, r.row_no, tuple(r.fields)) for r in page.rows]
    for pages_of in sizes.values():
        assert [n for n, _ in pages_of] == list(range(1, len(pages_of) + 1))
        assert all(size == 7 for _, size in pages_of[:-1]) and pages_of[-1][1] <= 7
    expected = defaultdict(list)
    for i, (name, fields) in enumerate(RECORD_PARTS.items()):
        for r in tables[name].collect():
            expected[r.pt_id].append((i, r.doc_path, r.table_no, r.row_no, tuple(r[f] for f in fields)))
    assert whole == {p: sorted(rows, key=lambda r: r[:4]) for p, rows in expected.items()}
