"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def norm(v):
    """A value in a form that compares equal across Spark rows and pandas/Python values."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_of(df, columns) -> list[tuple]:
    """Sorted normalized tuples of a Spark DataFrame's columns."""
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def frame_rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    return sorted((tuple(norm(x) for x in t) for t in pdf[columns].itertuples(index=False)), key=repr)


def record_titles_with_tables(monkeypatch) -> list[set[str]]:
    """From now on, collect for each parse of documents the titles of the sections whose tables it gives."""
    from ccdaspark.operators import cda

    parse, found = cda.parse_documents, []

    def recorded(*args, **named):
        parsed = parse(*args, **named)
        sections = parsed.selectExpr("explode(sections) AS s").where("size(s.tables) > 0")
        found.append({r["title"] for r in sections.select("s.title").distinct().collect()})
        return parsed

    monkeypatch.setattr(cda, "parse_documents", recorded)
    return found
