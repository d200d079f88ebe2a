"""Plan shape: no Python evaluation, no Cartesian products, one XML parse, and pruned reads of parsed documents."""

from __future__ import annotations

import pytest

from ccdaspark.corpus import Corpus
from ccdaspark.operators import charts

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    return Corpus(spark, small_dir)


@pytest.mark.parametrize("name", ["vitals", "features", "card", "assessment", "bp_history",
                                  "medication_flag", "condition_flags", "rejects"])
def test_no_python_or_cartesian_nodes(corpus, name):
    text = plan_text(getattr(corpus, name))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plan has {node}"


def test_parse_runs_once_and_later_reads_are_pruned(corpus):
    # After the one parse is written, consumers read the stored table, never the XML again.
    card = plan_text(corpus.card)
    assert "from_xml" not in card
    assert "ccda_documents" not in card
    ids_only = plan_text(corpus.patient_ids)
    assert "sections" not in ids_only.split("ReadSchema")[-1].split("\n")[0]


def test_features_group_patients_once(corpus):
    text = plan_text(corpus.features)
    # Stacked per-patient inputs are grouped by pt_id in one exchange, with demographics joined once.
    assert text.count("SortMergeJoin") + text.count("BroadcastHashJoin") + text.count("ShuffledHashJoin") <= 2


def test_chart_entries_read_the_documents_once(corpus):
    # The rows of all five clinical tables come from one scan of the parsed documents.
    assert plan_text(charts.chart_entries(corpus.accepted)).count("FileScan") == 1
