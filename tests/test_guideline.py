"""Goal, staging and drug-advice rules on hand-made patient features, including boundary values."""

from __future__ import annotations

import itertools

import pytest

from ccdaspark.operators import guideline, reports
from model import fired_rules

FLAGS = ["hx_htn", "hx_ua", "hx_sihd", "hx_mi", "hx_stktia", "hx_cvd", "hx_hf", "hx_hfpef", "hx_dm", "hx_ckd",
         "on_htn_meds", "on_diuretics", "on_dm_meds", "on_statin"]
SCHEMA = ("pt_id string, age_years int, race string, is_black boolean, "
          + ", ".join(f"{f} boolean" for f in FLAGS) + ", sbp double, dbp double")


def patient(pid, age, sbp, dbp, black=False, **flags):
    f = {k: False for k in FLAGS}
    f.update(flags)
    f["hx_cvd"] = f["hx_cvd"] or f["hx_sihd"] or f["hx_ua"] or f["hx_mi"]
    race = "Black or African American" if black else "White"
    return (pid, age, race, black, *[f[k] for k in FLAGS], sbp, dbp)


def assess(spark, rows):
    assessed = guideline.assessment_input(spark.createDataFrame(rows, SCHEMA))
    return guideline.bp_goal_status(assessed), assessed


def codes(spark, rows, group=None):
    _, assessed = assess(spark, rows)
    if group:
        first, last = guideline.GROUPS[group]
        df = guideline.rule_group(assessed, first, last)
        return {(r["pt_id"], r["rule_no"]) for r in df.collect()}
    return [(r["pt_id"], r["seq"], r["rule_code"]) for r in guideline.recommendations(assessed).orderBy("pt_id", "seq").collect()]


def test_goal_status_example(spark):
    status, _ = assess(spark, [patient("a", 40, 118.0, 80.0, hx_stktia=True)])
    r = status.collect()[0]
    assert (r["sbp_goal"], r["dbp_goal"], r["at_goal"], r["stage2"]) == (120, 80, False, False)


def test_no_reading_gives_null_status_and_only_goal_rules(spark):
    status, _ = assess(spark, [patient("a", 70, None, None, hx_htn=True, hx_stktia=True)])
    r = status.collect()[0]
    assert (r["at_goal"], r["stage2"]) == (None, None)
    assert codes(spark, [patient("a", 70, None, None, hx_htn=True, hx_stktia=True)]) == \
        [("a", 1, "GOAL_AGE65"), ("a", 2, "GOAL_STROKE")]


def test_undiagnosed_examples(spark):
    rows = [patient("a", 40, 118.0, 76.0), patient("b", 64, 120.0, 79.0), patient("c", 40, 140.0, 70.0)]
    assert codes(spark, rows, "undiagnosed_staging") == {("a", 3), ("a", 4), ("b", 5), ("c", 7)}


def test_diagnosed_examples(spark):
    rows = [patient("a", 50, 129.0, 79.0, hx_htn=True, hx_dm=True), patient("b", 50, 125.0, 78.0, hx_htn=True),
            patient("c", 50, 150.0, 85.0, hx_htn=True, hx_ckd=True)]
    assert codes(spark, rows, "diagnosed_follow_up") == {("a", 8), ("a", 9), ("b", 11), ("b", 13), ("c", 12), ("c", 13)}


def test_intensify_example(spark):
    rows = [patient("a", 70, 160.0, 95.0, hx_htn=True, hx_dm=True, on_htn_meds=True)]
    assert codes(spark, rows, "intensify_therapy") == {("a", 14), ("a", 21)}


def test_initiate_example(spark):
    rows = [patient("a", 50, 149.0, 85.0, black=True, hx_htn=True, hx_ckd=True)]
    assert codes(spark, rows, "initiate_therapy") == {("a", 29)}


def test_recommendations_example_in_order(spark):
    rows = [patient("a", 60, 128.0, 90.0, hx_htn=True, hx_hf=True, hx_hfpef=True, hx_ckd=True, on_htn_meds=True,
                    on_diuretics=True)]
    assert [c for _, _, c in codes(spark, rows)] == [
        "DX_ABOVE_1M", "DX_NONDRUG", "INT_ADHERENCE", "INT_HF", "INT_HFPEF_ON_DIURETIC", "INT_CKD", "INT_STAGE2"]


def test_every_flag_combination_at_threshold_values(spark):
    """Rules against the written definitions over flag combinations and pressures on both sides of each cut."""
    rows, expected = [], {}
    pressures = [(119.0, 79.0), (120.0, 79.0), (129.0, 80.0), (130.0, 79.0), (139.0, 89.0), (140.0, 89.0),
                 (139.0, 90.0), (150.0, 80.0), (149.0, 99.0)]
    flag_sets = itertools.product([False, True], repeat=6)
    n = 0
    for htn, meds, dm, ckd, hf, black in flag_sets:
        for age in (64, 65):
            for sbp, dbp in pressures:
                n += 1
                pid = f"p{n:05d}"
                row = patient(pid, age, sbp, dbp, black=black, hx_htn=htn, on_htn_meds=meds, hx_dm=dm, hx_ckd=ckd,
                              hx_hf=hf, hx_hfpef=hf and ckd, on_diuretics=meds and dm, hx_mi=black and dm,
                              hx_stktia=hf and not ckd)
                rows.append(row)
                f = dict(zip(["pt_id", "age_years", "race", "is_black", *FLAGS, "sbp", "dbp"], row))
                expected[pid] = [code for _, code in fired_rules(f)]
    got: dict[str, list[str]] = {pid: [] for pid in expected}
    for pid, _, code in codes(spark, rows):
        got[pid].append(code)
    assert got == expected
    fired = {c for cs in got.values() for c in cs}
    assert len(fired) == 31


@pytest.mark.parametrize("sbp,dbp,text", [(130.0, 80.0, "130/80"), (130.5, 80.0, "130.5/80"),
                                           (130.25, 79.95, "130.3/80")])
def test_bp_summary_text(spark, sbp, dbp, text):
    status, _ = assess(spark, [patient("a", 40, sbp, dbp)])
    assert reports.bp_summary(status).collect()[0]["current_bp"] == text
