"""Language identification: the family first, then one-versus-one linear machines inside it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccdaspark.llm.workers import map_batches, text_slices

FEATURES = 4096
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc", "la"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "indic": ("hi", "ur", "bn", "pa", "mr", "gu", "ne", "si"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "uralic": ("fi", "et", "hu"),
    "semitic": ("ar", "he", "mt"),
    "sinitic": ("zh", "yue"),
}


def family_of(language: str) -> str:
    """The family of a language code; codes not listed stand alone."""
    return next((f for f, members in FAMILIES.items() if language in members), language)


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """For each text, the square roots of the shares of its byte trigrams, hashed to FEATURES columns."""
    texts = texts.cast(pa.large_binary())
    lower = np.arange(256, dtype=np.uint32)
    lower[65:91] += 32
    out = np.zeros((len(texts), FEATURES), np.float32)
    for i, text in enumerate(texts):
        raw = lower[np.frombuffer(text.as_py() or b"", np.uint8)]
        if len(raw) > 2:
            code = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
            out[i] = np.sqrt(np.bincount(code, minlength=FEATURES) / len(code))
    return out


def fit_machine(x: np.ndarray, positive: np.ndarray, rounds: int = 120, decay: float = 1e-4) -> np.ndarray:
    """Weights, with the bias last, of a linear support vector machine, by accelerated descent on squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    w = before = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        ahead = w + i / (i + 3) * (w - before)
        short = np.maximum(0, 1 - y * (x @ ahead))
        before, w = w, ahead - 0.25 * (decay * ahead - 2 * (share * short * y) @ x)
    return w


class LanguageModel:
    """Machines between all families, and inside each family between all its languages."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([family_of(v) for v in languages])
        self.groups = {None: sorted(set(families))}
        self.groups |= {f: sorted(set(languages[families == f])) for f in self.groups[None]}
        self.machines = {}
        for group, names in self.groups.items():
            labels = families if group is None else languages
            for a, b in combinations(names, 2):
                mine = (labels == a) | (labels == b)
                self.machines[group, a, b] = fit_machine(x[mine], labels[mine] == a)

    def choose(self, x: np.ndarray, group: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The winner of the pairwise votes for each row, and how sure its narrowest vote was."""
        names = self.groups[group]
        votes = np.zeros((len(x), len(names)))
        sure = np.ones((len(x), len(names)))
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            w = self.machines[group, a, b]
            chance = 1 / (1 + np.exp(-3 * (x @ w[:-1] + w[-1]).astype(float)))
            votes[:, i] += chance
            votes[:, j] += 1 - chance
            sure[:, i], sure[:, j] = np.minimum(sure[:, i], chance), np.minimum(sure[:, j], 1 - chance)
        best = votes.argmax(axis=1)
        return np.array(names, object)[best], sure[np.arange(len(x)), best]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.choose(x, None)
        language = family.copy()
        for f in set(family):
            rows = family == f
            language[rows], sure = self.choose(x[rows], f)
            score[rows] *= sure
        return language, score


def train_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from `labelled` (doc_id, text, lang), on about `per_language` documents of each language.

    Documents are chosen by a hash of their id. Only their features come to the driver, 16 kB each, so the
    sample is bounded by the number of languages. Null languages and texts are left out; None without any.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = dict(map(tuple, labelled.groupBy("lang").count().collect()))
    if not counts:
        return None
    share = F.element_at(F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_language / n))]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < share * 1_000_000)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [x.tobytes() for x in trigram_shares(batch.column(0))]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], names=["lang", "features"])

    rows = sorted(map(tuple, map_batches(sample.select("text", "lang"), features, "lang string, features binary").collect()))
    x = np.stack([np.frombuffer(f, np.float32) for _, f in rows])
    return LanguageModel(x, np.array([lang for lang, _ in rows], object))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: doc_id, lang_pred and score (0 to 1), from the whole text alone.

    lang_pred is a language of the model, or `und` with score 0 where the text is null or has no letter, or
    where there is no model. Repeated rows are rated each; other columns are dropped.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            known = np.array([bool(model) and t.is_valid and any(map(str.isalpha, t.as_py())) for t in batch.column(1)], bool)
            language, score = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            if known.any():
                language[known], score[known] = model.predict(trigram_shares(batch.column(1).filter(pa.array(known))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(language, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return map_batches(docs.select("doc_id", "text"), identify, f"doc_id {kind}, lang_pred string, score double")
