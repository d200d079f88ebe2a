"""Reports over patients' courses and charts against plain Python over the clinical tables, on the copy with odd rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ccdaspark import queries
from ccdaspark.corpus import Corpus
from ccdaspark.operators import charts, clinical, follow_up, identity, vitals
from ccdaspark.operators.clinical import ROLE_TITLES


@pytest.fixture(scope="module")
def corpus(spark, odd_dir):
    return Corpus(spark, odd_dir)


@pytest.fixture(scope="module")
def written_at(corpus):
    return {d.doc_path: d.effective_ts for d in corpus.documents.collect()}


@pytest.fixture(scope="module")
def drug_of(corpus):
    """Names of the drug sheet with their drugs."""
    clean = lambda name: (name or "").lower().split("*")[0].strip()
    names = defaultdict(set)
    for r in corpus.drug_table.collect():
        drug = clean(r.generic if (r.generic or "").strip() else r.brand)
        for name in (clean(r.generic), clean(r.brand)):
            if name and drug:
                names[name].add(drug)
    return names


def test_encounter_gaps(corpus, odd_dir, spark):
    days = defaultdict(set)
    for r in corpus.encounters.collect():
        if r.encounter_ts:
            days[r.pt_id].add(r.encounter_ts.date())
    last = {r.pt_id: r.obs_ts for r in corpus.latest_bp.collect()}
    expected = {}
    for p in {r.pt_id for r in corpus.documents.collect()}:
        own = sorted(days[p])
        gap = max(((b - a).days, b, a) for a, b in zip(own, own[1:])) if len(own) > 1 else (None, None, None)
        overdue = p not in last or last[p].date() < dt.date(2024, 1, 1)
        expected[p] = (len(own), gap[0], gap[2], gap[1], own[-1] if own else None, last.get(p), overdue)
    assert {r[0]: tuple(r)[1:] for r in queries.encounter_gaps(spark, odd_dir).collect()} == expected


def test_encounter_gap_ties_and_the_year(spark):
    ids = spark.createDataFrame([("a",), ("b",), ("c",)], "pt_id string")
    day = lambda *d: dt.datetime(*d, 9)
    visits = spark.createDataFrame([("a", day(2020, 1, 1)), ("a", day(2020, 1, 11)), ("a", day(2020, 1, 21)), ("a", day(2020, 1, 21)), ("b", None)],
                                   "pt_id string, encounter_ts timestamp_ntz")
    bp = spark.createDataFrame([("a", day(2024, 3, 1)), ("b", day(2024, 2, 29))], "pt_id string, obs_ts timestamp_ntz")
    found = {r.pt_id: r for r in follow_up.encounter_gaps(ids, visits, bp, dt.date(2025, 3, 1)).collect()}
    assert (found["a"].encounter_days, found["a"].longest_gap_days, found["a"].gap_start) == (3, 10, dt.date(2020, 1, 11))
    assert [found[p].bp_overdue for p in "abc"] == [False, True, True]


def test_medication_changes(corpus, written_at, drug_of, odd_dir, spark):
    lists = defaultdict(lambda: defaultdict(set))
    for r in corpus.medications.collect():
        if written_at[r.doc_path]:
            lists[r.pt_id][written_at[r.doc_path]] |= drug_of.get((r.generic_name or "").strip().lower(), set())
    readings = defaultdict(list)
    for r in vitals.complete_readings(corpus.bp_pivot_full).collect():
        readings[r.pt_id].append((r.obs_ts, r.sbp, r.dbp))
    expected = set()
    for p, own in lists.items():
        times = sorted(own)
        for a, b in zip(times, times[1:]):
            before = max((x for x in readings[p] if x[0].date() <= b.date()), default=(None,) * 3)
            after = min((x for x in readings[p] if x[0].date() > b.date()), default=(None,) * 3)
            expected |= {(p, b, d, "started" if d in own[b] else "stopped", *before, *after) for d in own[a] ^ own[b]}
    found = queries.medication_changes(spark, odd_dir).collect()
    assert len(found) == len(expected) and expected
    assert {tuple(r) for r in found} == expected


def test_resistant_hypertension(corpus, drug_of, odd_dir, spark):
    drugs = defaultdict(set)
    for r in corpus.medications.collect():
        drugs[r.pt_id] |= drug_of.get((r.generic_name or "").strip().lower(), set())
    expected = {}
    for f in corpus.features.collect():
        n = len(drugs[f.pt_id])
        if f.hx_htn and f.sbp is not None:
            if (f.sbp > 130 or f.dbp > 80) and n >= 3:
                expected[f.pt_id] = ("uncontrolled", sorted(drugs[f.pt_id]))
            elif f.sbp < 130 and n >= 4:
                expected[f.pt_id] = ("four_drugs", sorted(drugs[f.pt_id]))
    found = queries.resistant_hypertension(spark, odd_dir).collect()
    assert expected and {r.pt_id: (r.reason, r.drugs) for r in found} == expected


def test_brand_and_generic_name_are_one_drug(spark):
    sheet = spark.createDataFrame([("Amlodipine*a", "Norvasc "), (" ", "Brandonly"), ("losartan", None)], "generic string, brand string")
    from ccdaspark.sources.drug_sheet import drug_names
    assert {tuple(r) for r in drug_names(sheet).collect()} == {
        ("amlodipine", "amlodipine"), ("norvasc", "amlodipine"), ("brandonly", "brandonly"), ("losartan", "losartan")}


@pytest.fixture(scope="module")
def entries(corpus, written_at):
    """(pt_id, kind, item, event_ts, value_text, qualifier, doc_path, effective_ts) of every clinical row."""
    problem_ts = corpus.problems.withColumn("ts", clinical.chart_ts(F.col("problem_date_text")))
    rows = [("encounter", r, r.encounter_type, r.encounter_ts, None, None) for r in corpus.encounters.collect()]
    rows += [("problem", r, r.description, r.ts, None, r.status) for r in problem_ts.collect()]
    rows += [("vital", r, r.vital_name, r.obs_ts, r.value_text, None) for r in corpus.vitals.collect()]
    rows += [("result", r, r.test, r.result_ts, r.value_text, r.units) for r in corpus.results.collect()]
    rows += [("medication", r, r.generic_name, None, None, r.strength) for r in corpus.medications.collect()]
    name = lambda text: None if text is None else re.sub("[ \t\r\n]+", " ", text.lower()).strip(" ")
    return [(r.pt_id, kind, name(item), ts, value, qualifier, r.doc_path, written_at[r.doc_path]) for kind, r, item, ts, value, qualifier in rows]


def test_section_title_drift(corpus, odd_dir, spark):
    source = {d.doc_path: (d.source_system, d.effective_ts.date().replace(day=1) if d.effective_ts else None) for d in corpus.documents.collect()}
    titles, counts = defaultdict(set), defaultdict(lambda: [0, 0])
    for r in corpus.section_catalog.collect():
        titles[r.doc_path].add(r.title)
    for doc, key in source.items():
        for role, title in ROLE_TITLES.items():
            counts[*key, role][0] += 1
            counts[*key, role][1] += title not in titles[doc]
    expected = {k: (n, lacking, lacking / n) for k, (n, lacking) in counts.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in queries.section_title_drift(spark, odd_dir).collect()} == expected


def test_long_chain_of_ids_is_one_person(spark):
    """Neighbours in the chain share a name, so the ends are linked only through all ids between them."""
    n = 1000
    rows = [(f"{i:05d}", f"Name{i + side}", "Same", dt.date(1950, 1, 1)) for i in range(n) for side in (0, 1)]
    rows += [("x", None, "Same", dt.date(1950, 1, 1)), ("y", " ", "Same", dt.date(1950, 1, 1))]
    people = spark.createDataFrame(rows, "pt_id string, first_name string, last_name string, birth_date date")
    found = {r.pt_id: (r.cluster_id, r.cluster_size) for r in identity.patient_identity_clusters(people.select("pt_id").distinct(), people).collect()}
    assert found == {f"{i:05d}": ("00000", n) for i in range(n)} | {"x": ("x", 1), "y": ("y", 1)}
