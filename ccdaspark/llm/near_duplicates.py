"""Near-duplicate documents: MinHash bands propose pairs, odd sketches sift them, full sets decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccdaspark.llm.words import WordBatch, mix64, window_hashes
from ccdaspark.llm.workers import map_batches, text_slices
from ccdaspark.operators.components import connected_components
from ccdaspark.sources.tables import stored

BANDS, ROWS = 32, 4
SAMPLES, SKETCH_BITS = 1024, 4096
# Estimates this far under the wanted similarity are left out: over five standard errors of 1024 samples.
MARGIN = 0.07
MEMBERS_A_TASK = 256
HUB_ROUNDS = 2
BLOCK, BLOCK_SHINGLES = 1000, 4_000_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes: `width` words, or all words of a shorter text."""
    words = WordBatch(texts, fold_case=True)
    for i in range(len(texts)):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        yield np.unique(window_hashes(own, min(width, len(own)), 0x2545F4914F6CDD1D + 2 * min(width, len(own)))) \
            if len(own) else own


def minima(hashes: np.ndarray, samples: int) -> np.ndarray:
    """The MinHash samples of a set, one for each of `samples` orders, made distinct by order."""
    place = np.arange(1, samples + 1, dtype=np.uint64)
    turns = mix64(place)
    flip, factor = turns.astype(np.uint32), (turns >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = np.full(samples, 0xFFFFFFFF, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 512):
        x = (short[i:i + 512, None] ^ flip) * factor
        x ^= x >> np.uint32(15)
        least = np.minimum(least, (x * np.uint32(0x2C1B3C6D)).min(axis=0))
    return mix64(least | place << np.uint64(32))


def banded_sets(docs: DataFrame, width: int) -> DataFrame:
    """One row per document: doc_id, n_shingles, two hashes of the whole set and its band keys."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, sums, mixes, bands = [], [], [], []
            for own in shingle_sets(batch.column(1), width):
                sizes.append(len(own))
                sums.append(own.sum(dtype=np.uint64).view(np.int64))
                mixes.append(np.bitwise_xor.reduce(mix64(own + np.uint64(77)), initial=np.uint64(0)).view(np.int64))
                keys = minima(own, BANDS * ROWS).reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64)
                bands.append(mix64(keys).view(np.int64) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_sum", "set_mix", "bands"])

    return map_batches(docs.select("doc_id", "text"), summarise,
                       f"doc_id {kind}, n_shingles long, set_sum long, set_mix long, bands array<long>")


def odd_sketches(docs: DataFrame, width: int) -> DataFrame:
    """The odd sketch of each document with words: doc_id and SKETCH_BITS bits as longs.

    Each MinHash sample flips one bit, so samples that two sets share cancel out in the exclusive or
    of their sketches, and the bits that are left tell how many they do not share.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bits = []
            for own in shingle_sets(batch.column(1), width):
                place = (minima(own, SAMPLES) % np.uint64(SKETCH_BITS)).astype(np.int64)
                odd = np.bincount(place, minlength=SKETCH_BITS) & 1
                bits.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.list_(pa.int64()))],
                                             names=["doc_id", "sketch"])

    return map_batches(docs.select("doc_id", "text"), sketch, f"doc_id {kind}, sketch array<long>")


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets by the share of bits in which their odd sketches differ."""
    differ = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    share = F.least(2 * differ / SKETCH_BITS, F.lit(0.999))
    return 1 + SKETCH_BITS / (4 * SAMPLES) * F.log(1 - share)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * shared >= `percent` * all members of two sorted sets, none of them empty."""
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def links_in_block(component: np.ndarray, bits: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of a block that any links between them connect, at most one a document.

    `component` numbers what is connected already, and `bits` has an odd sketch in each row. Pairs that
    sketches of enough likeness propose are decided on their full sets, unless a found link has connected them.
    """
    # The most differing bits that the estimate of `estimate` allows.
    most = SKETCH_BITS / 2 * (1 - np.exp((percent / 100 - MARGIN - 1) * 4 * SAMPLES / SKETCH_BITS))
    component, links = component.copy(), []
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(component[i + 1:] != component[i])
        others = others[np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64) <= most]
        for j in others:
            if component[j] != component[i] and similar(sets[i], sets[j], percent):
                component[component == component[j]] = component[i]
                links.append((i, j))
    return links


def bucket_links(members: DataFrame, known: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect whatever links between documents of one bucket connect.

    `members` has bucket, doc_id, component, and the bucket's size n and number of shingles n_bucket. A bucket
    is cut into chunks of about BLOCK documents or BLOCK_SHINGLES shingles, and each two chunks meet in a task that
    compares them in memory. So pairs are never listed, and no bucket is held whole or cut short.
    """
    chunks = F.least("n", F.ceil(F.greatest(F.col("n") / BLOCK, F.col("n_bucket") / BLOCK_SHINGLES))).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), chunks).cast("int")
    blocks = (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
              .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
                      "doc_id", F.xxhash64("component").alias("component"))
              .join(known, "doc_id").join(texts, "doc_id").select("block", "doc_id", "component", "sketch", "text"))
    kind = members.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, component, bits, sets, links = None, [], [], [], [], []

        def finish() -> None:
            if len(sets) > 1:
                found = links_in_block(np.array(component), np.array(bits), sets, percent)
                links.extend((ids[i], ids[j]) for i, j in found)
            for held in (ids, component, bits, sets):
                held.clear()

        def take_links() -> pa.RecordBatch:
            out = [pa.array([link[side] for link in links], batch_type) for side in (0, 1)]
            links.clear()
            return pa.RecordBatch.from_arrays(out, names=["a", "b"])

        batch_type = None
        for batch in text_slices(batches):
            batch_type = batch.column("doc_id").type
            sketches = batch.column("sketch").flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
            rows = zip(batch.column("block").to_pylist(), batch.column("doc_id").to_pylist(),
                       batch.column("component").to_pylist(), sketches, shingle_sets(batch.column("text"), width))
            for now, doc_id, label, sketch, own in rows:
                if now != block:
                    finish()
                    block = now
                ids.append(doc_id)
                component.append(label)
                bits.append(sketch)
                sets.append(own)
            yield take_links()
        finish()
        if links:
            yield take_links()

    return map_batches(blocks.repartition("block").sortWithinPartitions("block"), compare, f"a {kind}, b {kind}").distinct()


def linked_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of `pairs` (hub, member) whose full shingle sets are similar enough.

    The members of a hub come in groups of bounded size, each with its own copy of the hub's text, and a
    task reads them one after another, so a hub with very many members is spread over many tasks.
    """
    salt = (F.pmod(F.xxhash64("member"), F.ceil(F.col("members") / MEMBERS_A_TASK))).cast("long")
    sized = pairs.join(pairs.groupBy("hub").agg(F.count("*").alias("members")), "hub").withColumn("salt", salt)
    wanted = (sized.select("hub", "salt", F.lit(1).alias("role"), F.col("member").alias("doc_id"))
              .unionByName(sized.select("hub", "salt", F.lit(0).alias("role"), F.col("hub").alias("doc_id")).distinct()))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub_set = None
        for batch in text_slices(batches):
            linked = []
            for i, own in enumerate(shingle_sets(batch.column("text"), width)):
                if batch.column("role")[i].as_py() == 0:
                    hub_set = own
                    continue
                if similar(own, hub_set, percent):
                    linked.append(i)
            rows = batch.take(pa.array(linked, pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column("hub"), rows.column("doc_id")], names=["a", "b"])

    ready = wanted.join(texts, "doc_id").select("hub", "salt", "role", "doc_id", "text")
    return map_batches(ready.repartition("hub", "salt").sortWithinPartitions("hub", "salt", "role"), compare,
                       f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked when 100 * shared shingles >= `percent` * all their shingles. component_id is
    the smallest doc_id that links lead to, and the document with that id is kept. Words count in lower
    case (A-Z). Texts without words, null texts too, have no shingles and no links. Other columns are
    dropped, and an empty table gives an empty result. doc_id should be unique; of repeated rows each is returned.

    Documents with the same set share one representative. Sets of similarity 0.8 miss each
    other in all 32 bands with a chance under 1 in 10 million. Pairs within a band's bucket are not
    listed: its smallest document is compared with the others, then leaves, twice, which connects groups
    of copies. For buckets that hold documents still unconnected, `bucket_links` goes through the rest.
    """
    sets = stored(banded_sets(docs, width), "near-sets")
    same = ["n_shingles", "set_sum", "set_mix"]
    classes = stored(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "near-classes")
    firsts = classes.select(F.col("first_id").alias("doc_id")).distinct()
    singles = sets.join(firsts, "doc_id", "left_semi")
    rows = singles.select(F.explode("bands").alias("bucket"), "doc_id", "n_shingles")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(rows.join(shared, "bucket").distinct(), "near-buckets")
    involved = members.select("doc_id").distinct()
    texts = stored(docs.select("doc_id", "text").join(involved, "doc_id", "left_semi"), "near-texts")
    known = stored(odd_sketches(texts, width), "near-sketches")

    least = percent / 100 - MARGIN
    side = lambda name: known.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"{name}_sketch"))
    members = members.withColumn("component", F.col("doc_id"))
    links = None
    for turn in range(HUB_ROUNDS + 1):
        open_ = (members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"),
                                               F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.sum("n_shingles").alias("n_bucket"))
                 .where("low < high").select("bucket", "hub", "n", "n_bucket"))
        now = stored(members.join(open_, "bucket"), "near-buckets")
        if turn < HUB_ROUNDS:
            pairs = now.where("doc_id <> hub").select("hub", F.col("doc_id").alias("member")).distinct()
            likely = (pairs.join(side("hub"), "hub").join(side("member"), "member")
                      .where(estimate(F.col("hub_sketch"), F.col("member_sketch")) >= least).select("hub", "member"))
            found = linked_pairs(stored(likely, "near-pairs"), texts, width, percent)
        else:
            found = bucket_links(now, known, texts, width, percent)
        found = stored(found, "near-links")
        links = found if links is None else links.unionByName(found)
        components = stored(connected_components(links), "near-components")
        labels = components.select(F.col("node").alias("doc_id"), "component")
        members = (now.where("doc_id <> hub").select("bucket", "doc_id", "n_shingles").join(labels, "doc_id", "left")
                   .withColumn("component", F.coalesce("component", "doc_id")))

    out = sets.join(classes, same, "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"))
    out = (out.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
           .withColumn("component_id", F.coalesce("component", "first_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
