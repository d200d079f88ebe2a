"""Hard negatives for contrastive training: vectors of other labels that are almost as close to an anchor as its positives.

The search is Fagin's threshold algorithm. A block of candidates is sorted along each dimension. An anchor reads each of
these lists from the end that its own component favours, and scores every candidate that it meets on all dimensions. What
the lists still hold cannot score above the sum of the places reached, so the anchor stops once that sum lies
strictly below the last place of every result it looks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ccdaspark.llm.whitening import as_matrix, of_width
from ccdaspark.llm.workers import map_batches
from ccdaspark.sources.tables import stored

BLOCK_ROWS = 4096
ANCHOR_BYTES = 16_000_000  # vectors of the anchors that all tasks get at once
LARGEST = 1 << 20  # components are cut to this size, so that scores are exact


@dataclass
class Wanted:
    """The first `size` candidates of an anchor with a score from `low` to `high`, as far as they are found."""

    size: int
    low: float = -np.inf
    high: float = np.inf
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def least(self) -> float:
        """Candidates that score less than this cannot enter any more."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.size else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = np.flatnonzero((scores >= self.least()) & (scores <= self.high))
        if len(fits):
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            first = np.lexsort((ids, -scores))[:self.size]
            self.scores, self.ids = scores[first], ids[first]


class SortedLists:
    """A block of vectors with the order of its rows along each dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.labels = vectors, ids, labels
        self.order = np.argsort(vectors, axis=0)
        n = len(vectors)
        self.depths = np.unique(np.minimum(n, np.append(1, 16 << np.arange(max(1, int(n).bit_length())))))
        self.high = np.take_along_axis(vectors, self.order[n - self.depths], axis=0)
        self.low = np.take_along_axis(vectors, self.order[self.depths - 1], axis=0)

    def limits(self, anchors: np.ndarray) -> np.ndarray:
        """For each anchor and depth, the highest score that a row not yet met could have."""
        return np.maximum(anchors, 0) @ self.high.T + np.minimum(anchors, 0) @ self.low.T

    def search(self, anchor: np.ndarray, limits: np.ndarray, wanted: list[Wanted], allowed: np.ndarray) -> None:
        """Offer the rows that an anchor meets to all it wants, until no other row could enter."""
        n, done = len(self.ids), 0
        met = ~allowed
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        # No result can end above its upper end, so nothing is decided before all limits lie below these.
        at = int(np.argmax(np.append(limits < min(w.high for w in wanted), True)))
        if at == 0 and all(limits[0] < w.least() for w in wanted):
            return
        while True:
            at = min(at, len(self.depths) - 1)
            depth = self.depths[at]
            fresh = np.zeros(n, bool)
            fresh[self.order[n - depth:n - done, up].ravel()] = True
            fresh[self.order[done:depth, down].ravel()] = True
            if depth == n:
                fresh[:] = True  # an anchor of zeros reads no list
            fresh &= ~met
            met |= fresh
            rows = np.flatnonzero(fresh)
            scores, ids = self.vectors[rows] @ anchor, self.ids[rows]
            for w in wanted:
                w.offer(scores, ids)
            if depth == n or all(limits[at] < w.least() for w in wanted) or met.all():
                return
            done, at = depth, at + 1


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors, ids and labels of a task's rows in blocks of at most BLOCK_ROWS."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            yield as_matrix(part.column(2), width).astype(np.float64), part.column(0).to_numpy(), part.column(1).to_numpy()


def found_rows(wanted: dict[int, list[Wanted]]) -> Iterator[pa.RecordBatch]:
    """What a task has found, as (anchor, place of the result wanted, id, score)."""
    for anchor, results in wanted.items():
        for place, w in enumerate(results):
            n = len(w.ids)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, anchor)), pa.array(np.full(n, place)), pa.array(w.ids),
                                                  pa.array(w.scores.astype(np.int64))], names=["anchor", "place", "id", "score"])


FOUND = "anchor long, place long, id long, score long"


def first_of(found: DataFrame, size: int) -> DataFrame:
    """The first `size` of each result over all tasks, with their `rank`."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def find_positives(candidates: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, size: int) -> DataFrame:
    """The first `size` other rows of each anchor's label."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {}
        for block, block_ids, block_labels in blocks(batches, vectors.shape[1]):
            for label in np.intersect1d(block_labels, labels):
                same = block_labels == label
                lists = SortedLists(block[same], block_ids[same], block_labels[same])
                own = np.flatnonzero(labels == label)
                for a, limits in zip(own, lists.limits(vectors[own])):
                    lists.search(vectors[a], limits, wanted.setdefault(a, [Wanted(size)]), lists.ids != ids[a])
        yield from found_rows(wanted)

    return first_of(map_batches(candidates, search, FOUND), size)


def find_negatives(candidates: DataFrame, labels: np.ndarray, vectors: np.ndarray, windows: dict[int, list[tuple[int, int]]],
                   size: int) -> DataFrame:
    """The first `size` rows of other labels in each of an anchor's score windows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {a: [Wanted(size, low, high) for low, high in w] for a, w in windows.items()}
        for block in blocks(batches, vectors.shape[1]):
            lists = SortedLists(*block)
            limits = lists.limits(vectors)
            for a, results in wanted.items():
                lists.search(vectors[a], limits[a], results, lists.labels != labels[a])
        yield from found_rows(wanted)

    return first_of(map_batches(candidates, search, FOUND), size)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the closest vectors of other labels within a window of scores.

    `rows` has vec_id and label (whole numbers) and embedding (an array of numbers); other columns are ignored. `is_anchor`
    is a condition on vec_id. Components are multiplied by `scale` and rounded down; a score is the inner product of
    two such vectors. Higher scores come first, then smaller ids. The positives of an anchor are its first other rows of the
    same label. The negatives of a positive score from `low` to `high` percent of it, so a positive with a negative
    score has none. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, or with null or non-finite entries, take no part. Of rows that share a vec_id, the
    one with the smallest label and vector counts. Shorter vectors are filled up with zeros, and entries beyond 2**20
    after scaling are cut to that.

    The anchors go to all tasks in groups of about ANCHOR_BYTES, and each group reads the candidates twice.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) != float("inf")))
    whole = F.transform("embedding", lambda c: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(c.cast("double") * scale))).cast("int"))
    usable = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
              .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("x")))
    usable = stored(usable.groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*"), "vectors")
    width = usable.agg(F.max(F.size("x"))).first()[0] or 1
    candidates = usable.withColumn("x", of_width(F.col("x"), width))
    anchors = candidates.withColumnRenamed("id", "vec_id").where(is_anchor)
    groups = anchors.count() * 4 * width // ANCHOR_BYTES + 1
    mined = []
    for group in range(groups):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow()
        ids, labels = own.column("vec_id").to_numpy(), own.column("label").to_numpy()
        vectors = as_matrix(own.column("x").combine_chunks(), width).astype(np.float64)
        best = stored(find_positives(candidates, ids, labels, vectors, positives), "positives")
        windows, chosen = {}, []
        for r in best.orderBy("anchor", "rank").collect():
            least, most = -(-low * r["score"] // 100), high * r["score"] // 100
            if least <= most:
                windows.setdefault(r["anchor"], []).append((least, most))
                chosen.append((int(ids[r["anchor"]]), r["anchor"], len(windows[r["anchor"]]) - 1, r["id"], r["score"]))
        pairs = rows.sparkSession.createDataFrame(chosen, "anchor_id long, anchor long, place long, positive_id long, positive_score long")
        found = find_negatives(candidates, labels, vectors, windows, negatives)
        mined.append(stored(found.join(pairs, ["anchor", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    result = mined[0]
    for more in mined[1:]:
        result = result.unionByName(more)
    return result
