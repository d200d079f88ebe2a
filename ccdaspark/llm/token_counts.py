"""Token counts by greedy longest match, from one automaton over the vocabulary."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ccdaspark.llm.packing import byte_level_encoder
from ccdaspark.llm.workers import map_batches

REMEMBERED_WORDS = 500_000
ROOT = 0


class LongestMatch:
    """Counts the pieces of greedy longest matching in one pass over the bytes of a word.

    The vocabulary is a trie. Where a byte has no child, the link of the node leads to the state after
    the pieces that are then certain, and `popped` says how many they are. So no piece is built and no byte
    is read twice. Every single byte must be in the vocabulary.
    """

    def __init__(self, vocabulary: set[bytes]):
        self.child: list[dict[int, int]] = [{}]
        whole = {ROOT: False}
        for token in vocabulary:
            node = ROOT
            for byte in token:
                if byte not in self.child[node]:
                    self.child[node][byte] = len(self.child)
                    whole[len(self.child)] = False
                    self.child.append({})
                node = self.child[node][byte]
            whole[node] = True
        self.link = [ROOT] * len(self.child)
        self.popped = [0] * len(self.child)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self.child[parent].items():
                if whole[node]:
                    self.popped[node] = 1
                else:
                    state, count = self.link[parent], self.popped[parent]
                    while byte not in self.child[state]:
                        count += self.popped[state]
                        state = self.link[state]
                    self.link[node], self.popped[node] = self.child[state][byte], count
                queue.append(node)

    def count(self, word: bytes) -> int:
        node, pieces = ROOT, 0
        for byte in word:
            while byte not in self.child[node]:
                pieces += self.popped[node]
                node = self.link[node]
            node = self.child[node][byte]
        while node != ROOT:
            pieces += self.popped[node]
            node = self.link[node]
        return pieces


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id, n_words and n_tokens, the pieces of greedy longest match.

    `vocabulary` is the text of a byte-level BPE file. Words are parted by ASCII white space and carry one
    space before them, as in such vocabularies; the space itself is no piece of its own. Null and
    empty texts have 0 of both, repeated rows count each, and other columns are dropped.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = matcher_of(vocabulary)
        known: dict[bytes, int] = {}
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1).cast(pa.large_binary()):
                parts = (text.as_py() or b"").split()
                total = 0
                for word in parts:
                    n = known.get(word)
                    if n is None:
                        n = matcher.count(b" " + word)
                        if len(known) < REMEMBERED_WORDS:
                            known[word] = n
                    total += n
                words.append(len(parts))
                tokens.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_words", "n_tokens"])

    return map_batches(docs.select("doc_id", "text"), count, f"doc_id {kind}, n_words long, n_tokens long")


_matchers: dict[int, LongestMatch] = {}


def matcher_of(vocabulary: str) -> LongestMatch:
    """The automaton of a vocabulary, built once in each Python process."""
    key = hash(vocabulary)
    if key not in _matchers:
        _matchers[key] = LongestMatch(set(byte_level_encoder(vocabulary)._mergeable_ranks))
    return _matchers[key]
