"""Removing passages that repeat across documents, found through a shared grammar of their words.

Recompression renames a text round by round: runs of one symbol, then pairs of neighbours, become new
symbols. A symbol's name is a hash of what it stands for, so all tasks agree on it without talking to each
other, and equal passages get equal symbols wherever their surroundings cannot interfere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccdaspark.llm.words import BASE, WordBatch, mix64, window_hashes
from ccdaspark.llm.workers import map_batches, text_slices
from ccdaspark.sources.tables import discard, stored

ROUNDS = 9


def grammar(hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The symbols of some texts after each round: names, and the words [low, high) that decided each.

    `hashes` are the words of all texts, one after another, and `first` the place of each text's first word and,
    last, the end. Any text that holds the deciding words has the same symbol there. What lies beyond
    an end of a text is unknown, so a symbol that depends on it reaches out of its text.
    """
    starts_text = np.zeros(len(hashes) + 1, bool)
    starts_text[first] = True
    name, low = hashes, np.arange(len(hashes))
    high = low + 1
    yield name, low, high
    # Runs of one word: both neighbours decide where they end.
    begin = np.flatnonzero(np.concatenate(([True], name[1:] != name[:-1])) | starts_text[:-1])
    after = np.append(begin[1:], len(name))
    count = (after - begin).astype(np.uint64)
    name = np.where(count > 1, mix64(name[begin] + count * np.uint64(BASE)), name[begin])
    low, high = begin - 1, after + 1
    head, tail = starts_text[begin], starts_text[after]
    for turn in range(ROUNDS):
        right = (mix64(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
        joins = ~right & ~tail & np.append(right[1:], False)
        # A left symbol looks at its right neighbour, and a right one at its left neighbour.
        new_low = np.where(right & ~head, np.append(low[:1], low[:-1]), low)
        new_high = np.where(right | tail, high, np.append(high[1:], high[-1:]))
        # At the ends of a text there is no neighbour to look at.
        new_low[right & head] = np.minimum(new_low, begin - 1)[right & head]
        new_high[~right & tail] = np.maximum(new_high, after + 1)[~right & tail]
        pair = mix64(name * np.uint64(0xD1342543DE82EF95) + np.append(name[1:], name[:1]))
        stays = np.append(True, ~joins[:-1])
        last = np.append(stays[1:], True)
        name, low, high = np.where(joins, pair, name)[stays], new_low[stays], new_high[stays]
        begin, after, head, tail = begin[stays], after[last], head[stays], tail[last]
        yield name, low, high


def window_symbols(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of `width` words inside one text, and for each the highest symbol that its words alone decide.

    Equal windows get equal symbols, in whatever text they stand.
    """
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    starts = np.flatnonzero(room >= width)
    out = np.zeros(len(starts), np.uint64)
    if len(starts):
        for level, (name, low, high) in enumerate(grammar(hashes, first)):
            at = np.minimum(np.searchsorted(low, starts), len(low) - 1)  # the first symbol decided after the start
            inside = (low[at] >= starts) & (high[at] <= starts + width)
            out[inside] = mix64(name[at[inside]] + np.uint64(level))
    return starts, out


def without_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove each word inside a window of `width` words that a document with a smaller doc_id has too.

    Returns doc_id, text (the words that stay, joined by single spaces), n_words and n_removed; other
    columns are dropped. Windows are judged on the input, so what is removed elsewhere still counts. Null and
    empty texts have no words. Rows that share a doc_id are judged each by its own text, and none of them counts as
    smaller than another. Rows without a doc_id stay as they are and remove nothing elsewhere.

    Only symbols that different texts share lead to windows that may repeat. Those windows are compared by
    128 bits of hash. Of documents with the same words, the smallest doc_id stands for all.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def whole_hashes(words: WordBatch) -> np.ndarray:
        """One hash for all words of each text."""
        place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
        total = np.append(np.uint64(0), np.cumsum(mix64(words.hashes + place.astype(np.uint64) * np.uint64(BASE))))
        return (total[words.first[1:]] - total[words.first[:-1]]).view(np.int64)

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = WordBatch(batch.column(1))
            starts, symbol = window_symbols(words.hashes, words.first, width)
            text = np.searchsorted(words.first, starts, "right") - 1
            new = np.append(True, (symbol[1:] != symbol[:-1]) | (text[1:] != text[:-1]))[:len(starts)]
            symbol, text = symbol[new], text[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(symbol.view(np.int64)), pa.array(whole_hashes(words)[text]), *[batch.column(i).take(pa.array(text)) for i in (0, 2)]],
                names=["symbol", "whole", "doc_id", "text_key"])

    named = texts.where(F.col("doc_id").isNotNull())
    found = stored(map_batches(named, symbols, f"symbol long, whole long, doc_id {kind}, text_key long"), "passage-symbols")
    copies = stored(found.select("whole", "doc_id", "text_key").distinct(), "passage-texts")
    firsts = stored(copies.groupBy("whole").agg(F.min(F.struct("doc_id", "text_key")).alias("first")), "passage-firsts")
    shared = stored(found.groupBy("symbol").agg(F.min("whole").alias("low"), F.max("whole").alias("high"))
                    .where("low < high").select("symbol"), "passage-shared")
    marked = stored(found.join(shared, "symbol").groupBy("doc_id", "text_key").agg(F.collect_set("symbol").alias("symbols"))
                    .join(firsts.select("first.*"), ["doc_id", "text_key"], "left_semi"), "passage-suspects")
    discard(found, shared)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = WordBatch(batch.column(1))
            starts, symbol = window_symbols(words.hashes, words.first, width)
            text = np.searchsorted(words.first, starts, "right") - 1
            # A symbol that one text shares may be looked up in others of the slice too: more work, same result.
            shared = np.isin(symbol, batch.column(3).flatten().to_numpy().view(np.uint64))
            starts, text = starts[shared], text[shared]
            a, b = (window_hashes(words.hashes, width, base)[starts] for base in (BASE, 0xD1342543DE82EF95))
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), batch.column(0).take(pa.array(text)),
                 pa.array(whole_hashes(words)[text]), pa.array((starts - words.first[text]).astype(np.int32))],
                names=["a", "b", "doc_id", "whole", "at"])

    suspects = texts.join(marked, ["doc_id", "text_key"]).select("doc_id", "text", "text_key", "symbols")
    rows = stored(map_batches(suspects, windows, f"a long, b long, doc_id {kind}, whole long, at int"), "passage-windows")
    # Stored, so that the join below reads plain shuffles, whose frequent windows Spark can split.
    earliest = stored(rows.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                      .where("first_id < last_id").drop("last_id"), "passage-repeats")
    repeats = (rows.join(earliest, ["a", "b"]).where("doc_id > first_id")
               .groupBy("doc_id", "whole").agg(F.collect_set("at").alias("starts")))
    later = (copies.join(firsts, "whole").where("doc_id <> first.doc_id")
             .select("doc_id", "whole", F.array(F.lit(-1)).alias("starts")))
    removals = stored(repeats.unionByName(later).join(copies, ["doc_id", "whole"]).select("doc_id", "text_key", "starts"),
                      "passage-removals")
    discard(marked, rows, earliest, copies, firsts)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, starts in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
                words = (text.as_py() or b"").split()
                if starts.is_valid:
                    starts = np.array(starts.as_py())
                    edge = np.zeros(len(words) + 1, np.int64)
                    if starts[0] < 0:
                        edge[0] = 1
                    else:
                        np.add.at(edge, starts, 1)
                        np.add.at(edge, starts + width, -1)
                    gone = np.cumsum(edge)[:-1] > 0
                    stay = [w for w, g in zip(words, gone) if not g]
                else:
                    stay = words
                kept.append(b" ".join(stay).decode())
                total.append(len(words))
                removed.append(len(words) - len(stay))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"])

    ready = texts.join(removals, ["doc_id", "text_key"], "left").select("doc_id", "text", "starts")
    return map_batches(ready, remove, f"doc_id {kind}, text string, n_words long, n_removed long")
