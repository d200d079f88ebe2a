"""Secret scans over an inverted index of the character trigrams that the rules cannot match without."""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as regex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccdaspark.sources.tables import stored

MAX_VARIANTS = 64
GAP = "\0"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: all non-overlapping matches of `pattern` whose `group` has `min_chars` or more."""

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


# Runs of hex digits are matched as whole runs, so asking for 24 in the pattern is the same as checking later.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES


def _joined(parts: list[set[str]]) -> set[str]:
    out = {""}
    for part in parts:
        part = part if len(out) * len(part) <= MAX_VARIANTS else {GAP}
        out = {a + b for a in out for b in part}
    return out


def _variants(items) -> set[str]:
    """Texts that stand for all matches of a parsed pattern, with GAP for what is not fixed."""
    parts = []
    for kind, value in items:
        if kind is op.LITERAL:
            parts.append({chr(value)})
        elif kind is op.SUBPATTERN:
            parts.append(_variants(value[-1]))
        elif kind is op.BRANCH:
            parts.append(set().union(*map(_variants, value[1])))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[:2] == (0, 1):
            parts.append({""} | _variants(value[2]))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
            parts.append({x + GAP + x for x in _variants(value[2])} if value[:2] != (1, 1) else _variants(value[2]))
        elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
            parts.append({chr(v) for _, v in value})
        else:
            parts.append({GAP})
    return _joined(parts)


def trigram_query(pattern: str) -> list[list[str]]:
    """Lower-case trigrams that any match contains: one of the lists, and all in it. [] if there is no such query."""
    clauses = set()
    for text in _variants(regex.parse(pattern)):
        runs = text.lower().split(GAP)
        clauses.add(frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)))
    return sorted(sorted(c) for c in clauses if not any(other < c for other in clauses)) if all(clauses) else []


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row (trigram, doc_id) for each of `trigrams` in a document, in any case."""
    lowered = F.array(F.lower("text"))
    wanted = F.array(*map(F.lit, trigrams))
    found = F.flatten(F.transform(lowered, lambda text: F.filter(wanted, lambda t: F.contains(text, t))))
    return docs.select(F.explode(found).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents (doc_id, kinds) whose postings satisfy the trigram query of a rule."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    index = postings(docs, sorted({t for clauses in queries.values() for clause in clauses for t in clause}))
    has = lambda clause: F.size(F.array_except(F.array(*map(F.lit, clause)), "found")) == 0
    kinds = [F.when(has(clause), F.lit(kind)) for kind, clauses in queries.items() for clause in clauses]
    return (index.groupBy("doc_id").agg(F.collect_set("trigram").alias("found"))
            .select("doc_id", F.array_distinct(F.array_compact(F.array(*kinds))).alias("kinds"))
            .where(F.size("kinds") > 0))


def spans_of(text: Column, rule: Rule, place: int) -> Column:
    """Spans (start, place, end, kind) of one rule, in code points with `end` exclusive.

    The pieces between the matches and the matches themselves make up the text, so their lengths
    give the positions.
    """
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["before"])
        end = start + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        keep = F.coalesce(F.length(m["value"]) >= rule.min_chars, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add `secrets`, the spans of all rules in `text` by start and then by the order of the rules.

    Rules with mandatory trigrams run only on the documents that the index yields for them; the others
    scan every text. The index may yield a document too many, never one too few. Null texts have no
    spans, and repeated or null doc_ids are scanned row by row. A column named secrets is replaced.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    docs = docs.drop("secrets")
    text = F.coalesce(F.col("text"), F.lit(""))
    out = docs.withColumn("_kinds", F.array().cast("array<string>"))
    if indexed:
        found = stored(candidates(docs, indexed), "secrets").withColumnsRenamed({"doc_id": "_found", "kinds": "_kinds"})
        out = docs.join(found, docs["doc_id"].eqNullSafe(found["_found"]), "left").drop("_found")
    spans = [spans_of(text, r, i) if r not in indexed else
             F.when(F.array_contains("_kinds", r.kind), spans_of(text, r, i)) for i, r in enumerate(rules)]
    found = F.sort_array(F.flatten(F.array_compact(F.array(*spans))))
    return out.withColumn("secrets", found).drop("_kinds")


def redact(docs: DataFrame) -> DataFrame:
    """Replace each secret of `text` by [its kind]; overlapping secrets become one. Drops `secrets`."""

    def add(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        kept = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], kept, F.lit("["), s["kind"], F.lit("]")))
                        .otherwise(state["out"]).alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add, rest)
    return docs.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets")


def described(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
