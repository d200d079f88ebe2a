"""A brute-force, single-process model of the extraction and guideline rules, used only by the tests.

It reads landing rows with Python's ElementTree and pandas, one document at a time, and derives the
same tables the Spark jobs produce, following the written rules directly. It is slow and keeps
everything in memory, which is fine for the small test inputs; it exists so the Spark plans can be
compared with an independent implementation row by row.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import xml.etree.ElementTree as ET

import pandas as pd

NS = "{urn:hl7-org:v3}"
WS = " \t\n\r\f\v"


def _t(tag: str) -> str:
    return NS + tag


def clean(s):
    if s is None:
        return None
    s = s.strip(WS)
    return s or None


def text_of(el):
    if el is None:
        return None
    return clean("".join(el.itertext()))


# Documents ----------------------------------------------------------------------------------

def current_rows(landed: pd.DataFrame) -> pd.DataFrame:
    """Newest version per path: greatest received_at, then greatest xml (NULL lowest), then source."""
    df = landed.copy()
    df["_has"] = df["xml"].notna()
    df["_key"] = df["xml"].fillna("").map(lambda s: s.encode("utf-8"))
    df["_src"] = df["source_system"].map(lambda s: (s is not None, s or ""))
    df = df.sort_values(["doc_path", "received_at", "_has", "_key", "_src"])
    counts = df.groupby("doc_path").size().rename("version_count")
    last = df.groupby("doc_path").tail(1).set_index("doc_path")
    out = last[["xml", "received_at", "source_system"]].join(counts).reset_index()
    return out


def _ts14(v):
    if v is None:
        return None
    s = v[:14]
    if re.fullmatch(r"\d{14}", s):
        try:
            return dt.datetime.strptime(s, "%Y%m%d%H%M%S")
        except ValueError:
            pass
    s = v[:8]
    if re.fullmatch(r"\d{8}", s):
        try:
            return dt.datetime.strptime(s, "%Y%m%d")
        except ValueError:
            return None
    return None


def _date8(v):
    if v is None:
        return None
    s = v[:8]
    if re.fullmatch(r"\d{8}", s):
        try:
            return dt.datetime.strptime(s, "%Y%m%d").date()
        except ValueError:
            return None
    return None


def _code(el):
    if el is None:
        return None
    return clean(el.get("code"))


def _cell(td):
    own = [td.text] + [c.tail for c in td]
    pieces = [p.strip(WS) for p in own if p is not None]
    pieces = [p for p in pieces if p]
    if not pieces:
        content = ["".join(c.itertext()) for c in td if c.tag == _t("content")]
        pieces = [p.strip(WS) for p in content]
        pieces = [p for p in pieces if p]
    value = " ".join(pieces) if pieces else None
    try:
        span = int(td.get("rowspan", "1").strip(WS))
    except ValueError:
        span = 1
    return value, (span if span >= 1 else 1)


def _table_rows(table):
    for child in table:
        if child.tag == _t("tr"):
            yield child
        elif child.tag in (_t("thead"), _t("tbody"), _t("tfoot")):
            for tr in child:
                if tr.tag == _t("tr"):
                    yield tr


def _tables(section):
    text = section.find(_t("text"))
    if text is None:
        return []
    out = []
    for table in text.iter(_t("table")):
        rows = list(_table_rows(table))
        header_row = next((r for r in rows if r.find(_t("th")) is not None), None)
        headers = [text_of(th) for th in header_row.findall(_t("th"))] if header_row is not None else []
        data = [[_cell(td) for td in r.findall(_t("td"))] for r in rows if r.find(_t("td")) is not None]
        out.append((headers, data))
    return out


def _sections(root):
    body = root.find(f"{_t('component')}/{_t('structuredBody')}")
    out = []

    def walk(sec, depth):
        out.append((depth, text_of(sec.find(_t("title"))), _tables(sec)))
        for comp in sec.findall(_t("component")):
            for child in comp.findall(_t("section")):
                walk(child, depth + 1)

    if body is not None:
        for comp in body.findall(_t("component")):
            for sec in comp.findall(_t("section")):
                walk(sec, 1)
    return out


def parse(doc_path, xml):
    """(reason, info) for one current row; info is None unless accepted."""
    if xml is None or xml.strip(WS) == "":
        return "empty", None
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return "malformed", None
    if root.tag != _t("ClinicalDocument"):
        return "malformed", None
    role = None
    for rt in root.findall(_t("recordTarget")):
        role = rt.find(_t("patientRole"))
        if role is not None:
            break
    if role is None:
        return "no_patient_role", None
    first_id = role.find(_t("id"))
    ext = first_id.get("extension") if first_id is not None else None
    if not ext:
        return "no_patient_id", None
    patient = role.find(_t("patient"))
    name = patient.find(_t("name")) if patient is not None else None
    given = name.find(_t("given")) if name is not None else None
    family = name.find(_t("family")) if name is not None else None
    birth = patient.find(_t("birthTime")) if patient is not None else None
    birth_time = birth.get("value") if birth is not None else None
    eff = root.find(_t("effectiveTime"))
    demo = {
        "first_name": text_of(given), "last_name": text_of(family),
        "gender": _code(patient.find(_t("administrativeGenderCode")) if patient is not None else None),
        "race_code": _code(patient.find(_t("raceCode")) if patient is not None else None),
        "ethnicity_code": _code(patient.find(_t("ethnicGroupCode")) if patient is not None else None),
        "birth_time": birth_time, "birth_date": _date8(birth_time),
    }
    sections = _sections(root)
    info = {"pt_id": ext, "effective_ts": _ts14(eff.get("value") if eff is not None else None),
            "demo": demo, "sections": sections}
    return None, info


def fit_rows(headers, data):
    """Rows exactly as wide as the headers, honoring row spans."""
    n = len(headers)
    cover = [0] * n
    out = []
    for row in data:
        values, nxt = [], []
        k = 0
        for c in range(n):
            if cover[c] > 0:
                values.append(None)
                nxt.append(cover[c] - 1)
            else:
                cell = row[k] if k < len(row) else (None, 1)
                k += 1
                values.append(cell[0])
                nxt.append(cell[1] - 1)
        cover = nxt
        out.append(values)
    return out


class Model:
    """All derived tables of one landing table, computed eagerly in memory."""

    def __init__(self, landed: pd.DataFrame, sheet: pd.DataFrame, as_of: dt.date = dt.date(2025, 1, 1)):
        self.as_of = as_of
        self.current = current_rows(landed)
        docs, rejects = [], []
        for r in self.current.itertuples(index=False):
            reason, info = parse(r.doc_path, r.xml)
            if reason:
                rejects.append({"doc_path": r.doc_path, "source_system": r.source_system,
                                "received_at": r.received_at, "reason": reason})
            else:
                docs.append({"doc_path": r.doc_path, "source_system": r.source_system,
                             "received_at": r.received_at, **info})
        self.docs = docs
        self.rejects = pd.DataFrame(rejects, columns=["doc_path", "source_system", "received_at", "reason"])
        self.sheet = sheet

    # Sections ------------------------------------------------------------------------------

    def section_catalog(self):
        rows = []
        for d in self.docs:
            for i, (depth, title, tables) in enumerate(d["sections"], 1):
                rows.append((d["doc_path"], d["pt_id"], i, depth, title, len(tables)))
        return pd.DataFrame(rows, columns=["doc_path", "pt_id", "section_no", "depth", "title", "table_count"])

    def section_cells(self):
        rows = []
        for d in self.docs:
            for i, (_, _, tables) in enumerate(d["sections"], 1):
                for t, (headers, data) in enumerate(tables, 1):
                    if not headers:
                        continue
                    for r, row in enumerate(data, 1):
                        for c, (value, span) in enumerate(row, 1):
                            rows.append((d["doc_path"], i, t, r, c, value, span))
        return pd.DataFrame(rows, columns=["doc_path", "section_no", "table_no", "row_no", "cell_no", "value",
                                           "rowspan"])

    def section_rows(self):
        rows = []
        for d in self.docs:
            for i, (_, title, tables) in enumerate(d["sections"], 1):
                for t, (headers, data) in enumerate(tables, 1):
                    if not headers or not data:
                        continue
                    for r, cells in enumerate(fit_rows(headers, data), 1):
                        rows.append((d["doc_path"], d["pt_id"], i, title, t, r, headers, cells))
        return pd.DataFrame(rows, columns=["doc_path", "pt_id", "section_no", "title", "table_no", "row_no",
                                           "headers", "cells"])

    def role_rows(self, title):
        """(doc, table_no, row_no, headers, cells) of the last section titled `title` of each document."""
        for d in self.docs:
            chosen = [s for s in d["sections"] if s[1] == title]
            if not chosen:
                continue
            for t, (headers, data) in enumerate(chosen[-1][2], 1):
                if not headers or not data:
                    continue
                for r, cells in enumerate(fit_rows(headers, data), 1):
                    yield d, t, r, headers, cells

    @staticmethod
    def by_header(headers, cells, name):
        return cells[headers.index(name)] if name in headers else None

    # Clinical tables --------------------------------------------------------------------------

    def vitals(self):
        rows = []
        for d, t, r, _, cells in self.role_rows("Vital Signs"):
            get = (lambda i: cells[i] if i < len(cells) else None)
            rows.append((d["doc_path"], d["pt_id"], t, r, get(0), get(1), get(2), chart_ts(get(1))))
        return pd.DataFrame(rows, columns=["doc_path", "pt_id", "table_no", "row_no", "vital_name", "date_text",
                                           "value_text", "obs_ts"])

    def problems(self):
        rows = []
        for d, t, r, h, cells in self.role_rows("Problem List"):
            rows.append((d["doc_path"], d["pt_id"], t, r, self.by_header(h, cells, "Problem Description"),
                         self.by_header(h, cells, "Date"), self.by_header(h, cells, "Status")))
        return pd.DataFrame(rows, columns=["doc_path", "pt_id", "table_no", "row_no", "description",
                                           "problem_date_text", "status"])

    def medications(self):
        rows = []
        for d, t, r, h, cells in self.role_rows("Medications"):
            name = self.by_header(h, cells, "GenericName")
            strength = self.by_header(h, cells, "ProductStrength")
            rx = self.by_header(h, cells, "RXnormCode")
            rows.append((d["doc_path"], d["pt_id"], t, r, name, name.upper() if name is not None else None,
                         strength, re.findall(r"\d+", rx or ""), re.findall(r"\d+", strength or "")))
        return pd.DataFrame(rows, columns=["doc_path", "pt_id", "table_no", "row_no", "generic_name",
                                           "name_upper", "strength", "rxnorm", "dosage"])

    def encounters(self):
        rows = []
        for d, t, r, h, cells in self.role_rows("Encounters"):
            date = self.by_header(h, cells, "Date")
            rows.append((d["doc_path"], d["pt_id"], t, r, date, self.by_header(h, cells, "Type"), chart_ts(date)))
        return pd.DataFrame(rows, columns=["doc_path", "pt_id", "table_no", "row_no", "encounter_date_text",
                                           "encounter_type", "encounter_ts"])

    def results(self):
        rows = []
        for d, t, r, h, cells in self.role_rows("Results"):
            date, value = self.by_header(h, cells, "Date"), self.by_header(h, cells, "Value")
            rows.append((d["doc_path"], d["pt_id"], t, r, self.by_header(h, cells, "Test"), date, value,
                         self.by_header(h, cells, "Units"), chart_ts(date), bp_value(value)))
        return pd.DataFrame(rows, columns=["doc_path", "pt_id", "table_no", "row_no", "test", "date_text",
                                           "value_text", "units", "result_ts", "value_num"])

    def demographics_extract(self):
        rows = [{"doc_path": d["doc_path"], "pt_id": d["pt_id"], **d["demo"]} for d in self.docs]
        return pd.DataFrame(rows, columns=["doc_path", "pt_id", "first_name", "last_name", "gender", "race_code",
                                           "ethnicity_code", "birth_time", "birth_date"])

    # Patients ----------------------------------------------------------------------------------

    def patient_ids(self):
        return sorted({d["pt_id"] for d in self.docs})

    def demographics(self):
        ex = self.demographics_extract().sort_values("doc_path").groupby("pt_id").tail(1)
        out = []
        for r in ex.itertuples(index=False):
            age = (self.as_of - r.birth_date).days / 365 if r.birth_date is not None else None
            out.append({"pt_id": r.pt_id, "age_years": math.floor(age) if age is not None else None,
                        "race": RACE.get(r.race_code, r.race_code)})
        return pd.DataFrame(out).set_index("pt_id")

    def drug_terms(self, drug_class=None):
        terms = set()
        for r in self.sheet.itertuples(index=False):
            if drug_class is not None and r.drug_class != drug_class:
                continue
            for v in (r.generic, r.brand):
                if v is None or (isinstance(v, float) and math.isnan(v)):
                    continue
                t = v.lower().split("*", 1)[0].strip(WS)
                if t:
                    terms.add(t)
        return terms

    def features(self):
        """One dict per patient with the inputs of the rules."""
        probs = self.problems()
        meds = self.medications()
        terms, diuretics = self.drug_terms(), self.drug_terms("Diuretics")
        demo = self.demographics()
        latest = self.latest_bp()
        out = {}
        for pid in self.patient_ids():
            descs = [x.lower() for x in probs.loc[probs.pt_id == pid, "description"] if x is not None]

            def has(k):
                return any(k in x for x in descs)

            names = [x for x in meds.loc[meds.pt_id == pid, "generic_name"] if x is not None]
            norm = [x.strip(WS).lower() for x in names]
            f = {
                "hx_htn": has("hypertensi"), "hx_ua": has("unstable angina"),
                "hx_mi": has("myocardial infarction") or has("myocardial infaraction"),
                "hx_stktia": has("stroke"), "hx_hf": has("heart failure"), "hx_dm": has("diabetes mellitus"),
                "hx_ckd": has("chronic kidney"),
                "on_htn_meds": any(n in terms for n in norm), "on_diuretics": any(n in diuretics for n in norm),
                "on_dm_meds": any("metformin" in n.lower() for n in names),
                "on_statin": any("statin" in n.lower() for n in names),
            }
            f["hx_sihd"] = has("angina") and not f["hx_ua"]
            f["hx_cvd"] = f["hx_sihd"] or f["hx_ua"] or f["hx_mi"]
            f["hx_hfpef"] = f["hx_hf"] and has("preserved ejection")
            race = demo.loc[pid, "race"] if pid in demo.index else None
            age = demo.loc[pid, "age_years"] if pid in demo.index else None
            f["age_years"] = None if age is None or (isinstance(age, float) and math.isnan(age)) else int(age)
            f["is_black"] = race is not None and isinstance(race, str) and ("Black" in race or "African" in race)
            bp = latest.get(pid)
            f["sbp"], f["dbp"] = (bp[1], bp[2]) if bp else (None, None)
            out[pid] = f
        return out

    # Readings -----------------------------------------------------------------------------------

    def bp_pivot_full(self):
        v = self.vitals()
        v = v[v.vital_name.notna() & v.vital_name.map(lambda s: s is not None and "BP" in s) & v.obs_ts.notna()]
        acc = {}
        for r in v.itertuples(index=False):
            key = (r.pt_id, r.obs_ts)
            a = acc.setdefault(key, {"s": [], "d": []})
            val = bp_value(r.value_text)
            if r.vital_name == "Systolic BP" and val is not None:
                a["s"].append(val)
            if r.vital_name == "Diastolic BP" and val is not None:
                a["d"].append(val)
        return acc

    def bp_pivot(self, fill=0.0):
        return {k: (sum(a["s"]) / len(a["s"]) if a["s"] else fill, sum(a["d"]) / len(a["d"]) if a["d"] else fill)
                for k, a in self.bp_pivot_full().items()}

    def latest_bp(self):
        best = {}
        for (pid, ts), a in self.bp_pivot_full().items():
            if a["s"] and a["d"]:
                if pid not in best or ts > best[pid][0]:
                    best[pid] = (ts, sum(a["s"]) / len(a["s"]), sum(a["d"]) / len(a["d"]))
        return best

    def recommendations(self):
        out = []
        for pid, f in self.features().items():
            codes = fired_rules(f)
            out.extend((pid, i, no, code) for i, (no, code) in enumerate(codes, 1))
        return pd.DataFrame(out, columns=["pt_id", "seq", "rule_no", "rule_code"])


RACE = {"1002-5": "American Indian or Alaska Native", "2028-9": "Asian", "2054-5": "Black or African American",
        "2076-8": "Native Hawaiian or Other Pacific Islander", "2106-3": "White"}


def bp_value(text):
    if text is None:
        return None
    m = re.fullmatch(r"\D*(\d+(?:\.\d+)?)\D*", text)
    return float(m.group(1)) if m else None


def chart_ts(text):
    if text is None:
        return None
    s = text.strip(WS)
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?", s)
    if m:
        mo, d, y, h, mi, sec = m.groups()
        try:
            return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0))
        except ValueError:
            pass
    for pattern in (r"(\d{4})-(\d{2})-(\d{2})", r"(\d{4})(\d{2})(\d{2})"):
        m = re.fullmatch(pattern, s)
        if m:
            try:
                return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)))
            except ValueError:
                pass
    return None


def fired_rules(f):
    """(rule_no, rule_code) of every rule that fires for one patient's features, in rule order.

    A missing reading makes every comparison unknown, and an unknown predicate does not fire.
    """
    age, sbp, dbp = f["age_years"], f["sbp"], f["dbp"]
    high_risk = f["hx_cvd"] or f["hx_dm"] or f["hx_ckd"]
    sbp_goal = 130 if (age is not None and age >= 65) or high_risk else 120
    dbp_goal = 80
    out = []
    if age is not None and age >= 65:
        out.append((1, "GOAL_AGE65"))
    if f["hx_stktia"]:
        out.append((2, "GOAL_STROKE"))
    if sbp is None or dbp is None:
        return out
    at_goal = sbp < sbp_goal and dbp < dbp_goal
    stage2 = sbp - sbp_goal >= 20 or dbp - dbp_goal >= 10
    below = sbp < 140 and dbp < 90
    below130 = sbp < 130 and dbp < 80
    htn, meds = f["hx_htn"], f["on_htn_meds"]
    screen, treat = not htn and not at_goal, htn and not at_goal
    intensify, initiate = treat and meds, treat and not meds
    mild = initiate and not stage2
    black_only = f["is_black"] and not (f["hx_cvd"] or f["hx_hf"] or f["hx_ckd"])
    checks = [
        (3, "NODX_LIFESTYLE", not htn and at_goal), (4, "NODX_RECHECK_1Y", not htn and at_goal),
        (5, "NODX_ELEVATED", screen and below130), (6, "NODX_STAGE1", screen and not below130 and below),
        (7, "NODX_STAGE2", screen and not below),
        (8, "DX_LIFESTYLE", htn and at_goal), (9, "DX_RECHECK_1Y", htn and at_goal),
        (10, "DX_NEAR_RISK_1M", treat and below and high_risk), (11, "DX_NEAR_3_6M", treat and below and not high_risk),
        (12, "DX_ABOVE_1M", treat and not below), (13, "DX_NONDRUG", treat),
        (14, "INT_ADHERENCE", intensify), (15, "INT_BLACK", intensify and f["is_black"]),
        (16, "INT_CVD", intensify and f["hx_cvd"]), (17, "INT_HF", intensify and f["hx_hf"]),
        (18, "INT_HFPEF_NO_DIURETIC", intensify and f["hx_hfpef"] and not f["on_diuretics"]),
        (19, "INT_HFPEF_ON_DIURETIC", intensify and f["hx_hfpef"] and f["on_diuretics"]),
        (20, "INT_CKD", intensify and f["hx_ckd"]), (21, "INT_DM", intensify and f["hx_dm"]),
        (22, "INT_STAGE2", intensify and not f["hx_dm"] and stage2),
        (23, "INT_GENERAL", intensify and not f["hx_dm"] and not stage2),
        (24, "INI_BLACK", mild and black_only), (25, "INI_BLACK_TWO_DRUGS", mild and black_only),
        (26, "INI_CVD", mild and f["hx_cvd"]), (27, "INI_HF", mild and f["hx_hf"]),
        (28, "INI_HFPEF", mild and f["hx_hfpef"]), (29, "INI_CKD", mild and f["hx_ckd"]),
        (30, "INI_DM", mild and f["hx_dm"]), (31, "INI_STAGE2", initiate and stage2),
    ]
    return out + [(no, code) for no, code, hit in checks if hit]
