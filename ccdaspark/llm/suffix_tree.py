"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are those contexts, of one or more words, that predict the next word better than the context shortened
by its first word does. The test is how much likelier the context makes the words after it in the learned texts, each
predicted from the others. A text's probability is the product over its words, each after the longest state that ends
there and smoothed with the shorter ones.

The tree is never gathered anywhere. The corpus is written once as blocks of numbered words. In a few rounds, each
block asks for the counts of its distinct word groups, which are added up over all blocks by hash, evenly whatever
words are frequent. So a block learns just those states and counts that its own texts need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccdaspark.llm.words import BASE, WordBatch, mix64
from ccdaspark.llm.workers import map_batches, map_groups, text_slices
from ccdaspark.sources.tables import stored

BLOCK_TOKENS = 1_000_000
KEYS_AT_ONCE = 1_000_000
END = np.uint64(1)  # the token after the last word of a text
# Groups of words are told apart by 48 bits: of a trillion different ones, one in 300 would share its count with another.
GROUP_BITS = np.uint64(0xFFFFFFFFFFFF0000)

LEAST_COUNT = 3  # a context must occur this often, and so must a word to be predicted from one
LEAST_GAIN = 5.0  # and gain this much log-likelihood over the shorter one
SMOOTHING = 100.0  # weight of the shorter context, in occurrences


def packed(values: np.ndarray) -> bytes:
    """Numbers by place of their bytes, compressed: the leading bytes of small or sorted numbers take almost no room."""
    planes = values.view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that `packed` was given."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def coded_blocks(docs: DataFrame) -> DataFrame:
    """The texts of `docs` (doc_id, text, learn) as blocks of about BLOCK_TOKENS: the sorted hashes of a block's distinct
    words, and its tokens as places in them. Each text ends with one more token."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            ids = pa.concat_arrays([h[2] for h in held])
            lists = [ids, pa.array(np.concatenate([h[1] for h in held])), pa.concat_arrays([h[3] for h in held])]
            whole = pa.array([0, len(ids)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), *[pa.ListArray.from_arrays(whole, x) for x in lists],
                 pa.array([packed(words)]), pa.array([packed(tokens.astype(np.uint32))]), pa.array([len(tokens)])],
                names=["block", "doc_ids", "lengths", "learn", "words", "tokens", "n_tokens"])

        for batch in batches:
            for part in text_slices(iter([batch])):
                words = WordBatch(part.column(1), fold_case=True)
                held.append((np.insert(words.hashes, words.first[1:], END), np.diff(words.first) + 1, part.column(0), part.column(2)))
                size += len(held[-1][0])
                if size >= BLOCK_TOKENS:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, code, f"block long, doc_ids array<{kind}>, lengths array<long>, learn array<boolean>, words binary, "
                                   "tokens binary, n_tokens long")


class Block:
    """One block with the answers it has so far; `questions` are those that it needs next."""

    def __init__(self, row: dict, depth: int, total: int, distinct: int):
        self.doc_ids, lengths = row["doc_ids"], np.array(row["lengths"])
        self.first = np.cumsum(lengths) - lengths
        self.lengths, self.questions, self.answers = lengths, [], {}
        for a in sorted(row["answers"] or [], key=lambda a: (a["about"], a["part"])):
            self.answers.setdefault(a["about"], []).append(unpacked(a["counts"], np.int64))
        words, tokens = unpacked(row["words"], np.uint64), unpacked(row["tokens"], np.uint32)
        word, learn = words[tokens], np.repeat(np.array(row["learn"], bool), lengths)
        inside = np.arange(len(word)) - np.repeat(self.first, lengths)
        self.known = self.base = self.chance = None
        seen = self.ask("words", words, tokens, learn)
        if seen is None:
            return
        self.known, common = seen > 0, seen >= LEAST_COUNT
        self.base = (seen + 0.5) / (total + 0.5 * (distinct + 1))
        group, chance = word, self.base
        for k in range(1, depth + 1):
            # Tokens after a context of k words that occurs often enough.
            at = np.flatnonzero((inside >= k) & (np.append(0, seen[:-1]) >= LEAST_COUNT))
            context, total_after, counted = group[at - 1], seen[at - 1], common[at]
            longer = mix64(context * np.uint64(BASE) + word[at]) & GROUP_BITS
            answer = self.ask(f"groups {k}", *np.unique(longer[counted], return_inverse=True), learn[at[counted]])
            if answer is None:
                return
            found = np.zeros(len(at), np.int64)
            found[counted] = answer
            if chance is not None:
                shorter = chance[at]
                others = (np.maximum(found - 1, 0) + SMOOTHING * shorter) / (total_after - 1 + SMOOTHING)
                gain = np.round(1000 * learn[at] * np.log(others / shorter))
                state = self.ask(f"states {k}", *np.unique(context & GROUP_BITS, return_inverse=True), gain)
                if state is None:
                    chance = None
                else:
                    chance = chance.copy()
                    chance[at] = np.where(state >= 1000 * LEAST_GAIN, (found + SMOOTHING * shorter) / (total_after + SMOOTHING), shorter)
            group, seen = np.zeros_like(word), np.zeros_like(seen)
            group[at], seen[at] = longer, found
        self.chance = chance

    def ask(self, about: str, keys: np.ndarray, place: np.ndarray, weights: np.ndarray) -> np.ndarray | None:
        """The sum of the weights that all blocks give to each token's key, or None until it is known. `keys` are
        distinct and rising, and `place` says which one each token has."""
        if about in self.answers:
            return np.concatenate(self.answers[about])[place]
        if len(keys):
            self.questions.append((about, keys, np.bincount(place, weights, len(keys)).astype(np.int64)))
            return None
        return np.zeros(0, np.int64)


def add_up(table: pa.Table) -> pa.Table:
    """Answer the questions of all blocks about one part of the keys."""
    keys = [unpacked(k.as_py(), np.uint64) for k in table.column("keys")]
    own = np.concatenate([unpacked(c.as_py(), np.int64) for c in table.column("counts")])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, place, own)
    answers = np.split(sums[place], np.cumsum([len(k) for k in keys])[:-1])
    once = np.arange(len(keys)) == 0
    return pa.table({"about": table.column("about"), "part": table.column("part"), "block": table.column("block"),
                     "counts": pa.array([packed(a) for a in answers]), "total": pa.array(once * sums.sum()),
                     "distinct": pa.array(once * np.count_nonzero(sums))})


def score_texts(docs: DataFrame, learn: Column, depth: int = 2) -> DataFrame:
    """The log10 probability of each text under a suffix tree learned from the rows where `learn` holds.

    Texts count in lower case (A-Z only) as their words and one end. Contexts have up to `depth` words. Returns doc_id,
    n_tokens, n_known (tokens that the learned texts have), train_tokens (all of theirs), base_score (from the words'
    frequencies alone) and score; other columns are dropped. Null texts count as empty, and have the end alone. Repeated
    rows count each. A null condition does not hold. Without a row to learn from, every token has the probability 1.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = stored(coded_blocks(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))), "tree-blocks")
    parts = (coded.agg(F.sum("n_tokens")).first()[0] or 0) // KEYS_AT_ONCE + 8
    total = distinct = 0
    known = coded.withColumn("answers", F.lit(None).cast("array<struct<about: string, part: long, counts: binary>>"))
    answers = None
    for _ in range(depth + 2):

        def ask(batches: Iterator[pa.RecordBatch], total=total, distinct=distinct) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1).to_pylist()[0]
                    for about, keys, counts in Block(row, depth, total, distinct).questions:
                        part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
                        for a, b in zip(cuts, cuts[1:]):
                            yield pa.RecordBatch.from_pydict({
                                "about": [about], "part": [int(part[a])], "block": [row["block"]], "keys": [packed(keys[a:b])],
                                "counts": [packed(counts[a:b])]})

        questions = map_batches(known, ask, "about string, part long, block long, keys binary, counts binary")
        new = stored(map_groups(questions.groupBy("about", "part"), add_up,
                                "about string, part long, block long, counts binary, total long, distinct long"), "tree-counts")
        if answers is None:
            total, distinct = new.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
        answers = new if answers is None else answers.unionByName(new)
        known = coded.join(answers.groupBy("block").agg(F.collect_list(F.struct("about", "part", "counts")).alias("answers")), "block")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                b = Block(batch.slice(i, 1).to_pylist()[0], depth, total, distinct)
                added = lambda x: pa.array(np.add.reduceat(x, b.first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(i, 1).flatten(), pa.array(b.lengths), added(b.known.astype(np.int64)),
                     pa.array(np.full(len(b.first), total)), added(np.log10(b.base)), added(np.log10(b.chance))],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return map_batches(known, score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
