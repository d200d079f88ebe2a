"""Packing documents into training sequences with a fixed number of open windows."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ccdaspark.llm.workers import map_batches

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
END_TOKEN = 1
# A gap of fewer tokens is padded; a larger one takes the head of the next document.
LEAST_PIECE = 32
ROWS_OUT = 2000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_level_encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary in the JSON format of the `tokenizers` library.

    It gives the same ids as that library, several times faster. In the file, a printable byte stands for
    itself and the other 68 are numbered from code point 256 on.
    """
    model = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def slow_encoder(vocabulary: str) -> tokenizers.Tokenizer:
    """The `tokenizers` library's own encoder for the same vocabulary."""
    return tokenizers.Tokenizer.from_str(vocabulary)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """Ids of the tokens of a text. The fast encoder gives up on very long runs of white space."""
    try:
        return byte_level_encoder(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(slow_encoder(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)


class Packer:
    """Places pieces of documents in sequences of `size` tokens, keeping at most `windows` of them open."""

    def __init__(self, first_id: int, size: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS):
        self.next_id, self.size, self.windows = first_id, size, windows
        self.open: list[tuple[int, list]] = []  # tokens used, pieces
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Full sequences first; the rest goes where it leaves the least room, or fills up the fullest window."""
        start, total = 0, len(ids)
        while total - start >= self.size:
            self.emit([(doc_id, start, ids[start:start + self.size], total)])
            start += self.size
        while start < total:
            rest = total - start
            fitting = [(used, i) for i, (used, _) in enumerate(self.open) if used + rest <= self.size]
            if fitting:
                at = max(fitting)[1]
                take = rest
            elif len(self.open) < self.windows:
                self.open.append((0, []))
                at, take = len(self.open) - 1, rest
            else:
                at = max(range(len(self.open)), key=lambda i: self.open[i][0])
                take = self.size - self.open[at][0]
                if take < LEAST_PIECE:
                    self.emit(self.open.pop(at)[1])
                    continue
            used, pieces = self.open[at]
            pieces.append((doc_id, start, ids[start:start + take], total))
            self.open[at] = (used + take, pieces)
            start += take
            if used + take == self.size:
                self.emit(self.open.pop(at)[1])

    def finish(self) -> None:
        """Merge what is still open into full sequences; the last tokens go into sequences of powers of two."""
        pieces = [p for _, window in sorted(self.open, key=lambda w: -w[0]) for p in window]
        left = sum(len(p[2]) for p in pieces)
        self.open, batch, room = [], [], 0
        for doc_id, start, ids, total in pieces:
            while len(ids):
                if not room:
                    room = min(self.size, 1 << (left.bit_length() - 1))
                    left -= room
                batch.append((doc_id, start, ids[:room], total))
                taken = len(batch[-1][2])
                start, ids, room = start + taken, ids[taken:], room - taken
                if not room:
                    self.emit(batch)
                    batch = []

    def emit(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.next_id, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
        self.next_id += 1


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS) -> DataFrame:
    """Cut the tokens of all documents into pieces and the pieces into sequences of `size` tokens.

    Returns one row per piece: doc_id, start and length (its place in the document's tokens), doc_tokens,
    sequence_id, offset (its place in the sequence) and token_ids (little-endian unsigned 32-bit). Each
    document ends with token 1, and each token lies in one piece. `vocabulary` is the text of a
    byte-level BPE file, which every task gets. Null texts count as empty, repeated rows are packed each,
    other columns are dropped, and an empty table gives no pieces.

    Each partition packs its documents by itself and holds no more than `windows` open sequences. Only
    gaps under 32 tokens are padded. Sequence ids follow the partition number, so `docs` should come from
    stored files: a task that runs again must see the same rows in the same order.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 33, size, windows)
        schema = None

        def out() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            long = pa.int64()
            schema = pa.schema([("doc_id", batch.schema.field(0).type), ("start", long), ("length", long),
                                ("doc_tokens", long), ("sequence_id", long), ("offset", long), ("token_ids", pa.binary())])
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = token_ids(text.as_py() or "", vocabulary)
                packer.add(doc_id.as_py(), np.append(ids, np.uint32(END_TOKEN)))
                if len(packer.rows) >= ROWS_OUT:
                    yield out()
        packer.finish()
        if packer.rows:
            yield out()

    return map_batches(docs.select("doc_id", "text"), pack, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")
