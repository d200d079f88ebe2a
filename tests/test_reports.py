"""Reports and per-patient tables against pandas versions built from the brute-force model's tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest

from ccdaspark import queries
from ccdaspark.corpus import Corpus
from model import RACE, WS, Model, bp_value
from helpers import norm, rows_of

ETHNICITY = {"2186-5": "Not Hispanic or Latino", "2135-2": "Hispanic or Latino"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def env(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} tables absent")
    landed = pd.read_parquet(os.path.join(folder, "ccda_documents.parquet"))
    landed = landed.astype(object).where(landed.notna(), None)
    sheet = pd.read_parquet(os.path.join(folder, "drug_class_sheet.parquet"))
    sheet = sheet.astype(object).where(sheet.notna(), None)
    return spark, folder, Corpus(spark, folder), Model(landed, sheet), landed, sheet


def table(rows, cols):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr), cols


def check(df, expected_rows, cols):
    assert rows_of(df, cols) == sorted((tuple(norm(x) for x in r) for r in expected_rows), key=repr)


def test_patient_demographics_and_profile(env):
    spark, folder, c, m, _, _ = env
    ex = m.demographics_extract().sort_values("doc_path").groupby("pt_id").tail(1)
    rows, prof = [], []
    for r in ex.itertuples(index=False):
        age = (dt.date(2025, 1, 1) - r.birth_date).days / 365 if r.birth_date is not None else None
        race = RACE.get(r.race_code, r.race_code)
        rows.append((r.pt_id, r.doc_path, r.first_name, r.last_name, r.gender, r.birth_date, age,
                     math.floor(age) if age is not None else None, race, ETHNICITY.get(r.ethnicity_code, r.ethnicity_code)))
        parts = [p for p in (r.first_name, r.last_name) if p is not None]
        prof.append((r.pt_id, " ".join(parts) if parts else None, rows[-1][7], r.gender, race))
    check(c.demographics, rows, ["pt_id", "doc_path", "first_name", "last_name", "gender", "birth_date", "age",
                                 "age_years", "race", "ethnicity"])
    check(c.profile, prof, ["pt_id", "full_name", "age_years", "gender", "race"])


def test_medication_flags_and_use(env):
    spark, folder, c, m, _, _ = env
    meds = m.medications()
    terms, diur = m.drug_terms(), m.drug_terms("Diuretics")
    flag_rows, use = [], {}
    for r in meds.itertuples(index=False):
        n = r.generic_name.strip(WS).lower() if r.generic_name is not None else None
        htn, d = n in terms, n in diur
        flag_rows.append((r.doc_path, r.table_no, r.row_no, htn, d))
        low = (r.generic_name or "").lower()
        u = use.setdefault(r.pt_id, [False] * 4)
        use[r.pt_id] = [u[0] or htn, u[1] or d, u[2] or "metformin" in low, u[3] or "statin" in low]
    check(c.medication_flag, flag_rows, ["doc_path", "table_no", "row_no", "htn_med", "diuretic"])
    expected_use = [(p, *use.get(p, [False] * 4)) for p in m.patient_ids()]
    check(c.medication_use, expected_use, ["pt_id", "on_htn_meds", "on_diuretics", "on_dm_meds", "on_statin"])


def test_results_and_medication_reports(env):
    spark, folder, c, m, _, sheet = env
    res = m.results()
    res = res[res.test.notna() & res.result_ts.notna()]
    latest = []
    for (pid, test), g in res.groupby(["pt_id", "test"]):
        best = max(g.itertuples(index=False),
                   key=lambda r: (r.result_ts, r.value_text is not None, (r.value_text or "").encode()))
        latest.append((pid, test, best.result_ts, best.value_text, best.value_num, best.units, len(g)))
    check(queries.latest_result_per_test(spark, folder), latest,
          ["pt_id", "test", "result_ts", "value_text", "value_num", "units", "n_results"])

    meds = m.medications()
    terms = m.drug_terms()
    names = meds.assign(name=meds.generic_name.map(lambda s: s.strip(WS).lower() if s is not None else None))
    names = names[names.name.notna() & (names.name != "")]
    unmatched = names[~names.name.isin(terms)]
    rows = [(n, len(g), g.pt_id.nunique(), g.doc_path.nunique()) for n, g in unmatched.groupby("name")]
    check(queries.unmatched_medication_names(spark, folder), rows, ["name", "rows", "patients", "documents"])

    classes = sorted({x for x in sheet.drug_class if x is not None})
    use = []
    for cls in classes:
        t = m.drug_terms(cls)
        hit = names[names.name.isin(t)]
        use.append((cls, hit.pt_id.nunique(), len(hit)))
    check(queries.antihypertensive_class_use(spark, folder), use, ["drug_class", "patients", "med_rows"])


def test_encounter_volume(env):
    spark, folder, c, m, _, _ = env
    enc = m.encounters()
    enc = enc[enc.encounter_ts.notna()]
    triples = {(r.pt_id, r.encounter_ts, r.encounter_type) for r in enc.itertuples(index=False)}
    agg = {}
    for pid, ts, typ in triples:
        key = (dt.date(ts.year, ts.month, 1), typ)
        a = agg.setdefault(key, [0, set()])
        a[0] += 1
        a[1].add(pid)
    rows = [(k[0], k[1], v[0], len(v[1])) for k, v in agg.items()]
    check(queries.encounter_volume_monthly(spark, folder), rows, ["month", "encounter_type", "encounters", "patients"])


def test_vital_parse_failures(env):
    spark, folder, c, m, _, _ = env
    v = m.vitals()
    out = {}
    for r in v.itertuples(index=False):
        a = out.setdefault(r.vital_name, [0, 0, 0, 0, None])
        a[0] += 1
        a[1] += r.obs_ts is None or pd.isna(r.obs_ts)
        bp = bp_value(r.value_text)
        a[2] += bp is None
        a[3] += bmi(r.value_text) is None
        if bp is None and r.value_text is not None:
            a[4] = r.value_text if a[4] is None or r.value_text.encode() < a[4].encode() else a[4]
    check(queries.vital_parse_failures(spark, folder), [(k, *v) for k, v in out.items()],
          ["vital_name", "rows", "bad_date", "bad_bp", "bad_bmi", "sample_bad_value"])


def bmi(text):
    if text is None:
        return None
    rest = text.replace("kg/m2", "").strip(WS)
    import re
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", rest):
        return None
    return float(rest)


def test_patient_record(env):
    spark, folder, c, m, _, _ = env
    got = {r["pt_id"]: r for r in queries.patient_record(spark, folder).collect()}
    assert set(got) == set(m.patient_ids())
    tables = {
        "encounters": (m.encounters(), ["encounter_date_text", "encounter_type"]),
        "problems": (m.problems(), ["description"]),
        "vitals": (m.vitals(), ["vital_name", "date_text", "value_text"]),
        "results": (m.results(), ["test", "date_text", "value_text"]),
        "medications": (m.medications(), ["generic_name", "strength"]),
    }
    for pid, row in got.items():
        assert list(row["doc_paths"]) == sorted(d["doc_path"] for d in m.docs if d["pt_id"] == pid)
        for name, (df, cols) in tables.items():
            part = df[df.pt_id == pid].sort_values(["doc_path", "table_no", "row_no"])
            expected = [r[0] if len(cols) == 1 else tuple(r) for r in part[cols].itertuples(index=False)]
            actual = [x if len(cols) == 1 else tuple(x) for x in row[name]]
            assert actual == expected, (pid, name)


def test_prevalence_and_untreated(env):
    spark, folder, c, m, _, _ = env
    feats = m.features()
    n = len(feats)
    flags = ["hx_htn", "hx_ua", "hx_sihd", "hx_mi", "hx_stktia", "hx_cvd", "hx_hf", "hx_hfpef", "hx_dm", "hx_ckd"]
    got = {r["flag"]: (r["patients"], r["share"]) for r in queries.comorbidity_prevalence(spark, folder).collect()}
    assert set(got) == set(flags)
    for f in flags:
        k = sum(1 for x in feats.values() if x[f])
        assert got[f][0] == k and got[f][1] == pytest.approx(k / n)

    untreated = set()
    for pid, f in feats.items():
        if f["sbp"] is None or not f["hx_htn"] or f["on_htn_meds"]:
            continue
        high_risk = f["hx_cvd"] or f["hx_dm"] or f["hx_ckd"]
        goal = 130 if (f["age_years"] is not None and f["age_years"] >= 65) or high_risk else 120
        if not (f["sbp"] < goal and f["dbp"] < 80):
            untreated.add(pid)
    assert {r["pt_id"] for r in queries.untreated_hypertensives(spark, folder).collect()} == untreated
