"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ccdaspark.sources.tables import stored

MAX_BLOCK_WORDS = 1024
BLOCKS_OF_SMALLEST = 100
WORDS_PER_SHARD = 1_000_000
MAX_SHARDS = 65_536


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, by code point with null last, the `weights` in turn (columns source, weight)."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
                          .alias("weight"))


def source_targets(sources: DataFrame, max_repeat: int = 3) -> DataFrame:
    """Add `target`: each source's part of all words by weight, at most `max_repeat` times its size.

    `sources` has one row per source (source, weight > 0, source_size). What a full source cannot take
    is shared among the others by weight, again and again, until none is above its limit. With the
    sources ordered by limit / weight, the full ones come first, so the common level of the rest
    is the largest of the levels found by filling 0, 1, 2, ... sources.
    """
    limit = F.col("source_size") * max_repeat
    by_fill = Window.orderBy(limit / F.col("weight"), "source")
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
             / F.sum("weight").over(later))
    return (sources.withColumn("level", level)
            .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.max("level").over(everything)))
            .drop("level"))


def apportion(sources: DataFrame) -> DataFrame:
    """Add `block_words` and `blocks`: whole blocks per source, given to the highest quotients.

    Block k (from 0) of a source has the quotient target / (2k + 1), and as many blocks are given as
    all targets hold. Only the few blocks around target / block_words can be won or lost, so only
    these are ranked. The block size follows the smallest target, for which 100 blocks are kept.
    """
    everything = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    size = F.greatest(F.lit(1), F.least(F.lit(MAX_BLOCK_WORDS), F.floor(smallest / BLOCKS_OF_SMALLEST))).cast("long")
    sized = (sources.withColumn("block_words", F.coalesce(size, F.lit(1).cast("long")))
             .withColumn("sure", F.greatest(F.lit(0), F.floor(F.col("target") / F.col("block_words")) - 2))
             .withColumn("open", F.round(F.sum("target").over(everything) / F.col("block_words"))
                         - F.sum("sure").over(everything)))
    ranked = (sized.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(5))))
              .withColumn("quotient", F.col("target") / (2 * (F.col("sure") + F.col("k")) + 1))
              .withColumn("place", F.row_number().over(Window.orderBy(F.desc("quotient"), "source", "k"))))
    won = F.sum(F.when((F.col("place") <= F.col("open")) & (F.col("quotient") > 0), 1).otherwise(0))
    return (ranked.groupBy("source", "weight", "source_size", "target", "block_words", "sure")
            .agg(won.alias("won")).withColumn("blocks", (F.col("sure") + F.col("won")).cast("long")).drop("sure", "won"))


def overlap(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Length that the ranges [a, b) and [c, d) share."""
    return F.greatest(F.lit(0), F.least(b, d) - F.greatest(a, c))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_repeat: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    `docs` needs doc_id, source and size (its words, not null); all its columns are kept, and
    source_size, target and taken are added, replacing columns of these names. `weights` has one
    row per source (source, weight); by default the weights 5, 2, 1 repeat by code point. Sources are labels of a mix, so
    their table (one row each) is small; the documents of one source may be any number.

    Each source wins whole blocks (`apportion`), which its shards (documents by a seeded hash, about a
    million words each) divide by the same rule. A shard takes all its words as often as its blocks
    allow, and one run of blocks from a seeded start for the rest. No document is taken more than
    `max_repeat` times. Sources without words get nothing. The result depends only on the rows and
    the seed. Repeated rows count each.
    """
    docs = docs.drop("source_size", "target", "taken")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = repeating_weights(sources) if weights is None else weights
    known = sources.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))) \
        .select("s.source", "weight", "source_size")
    shares = stored(
        apportion(source_targets(known, max_repeat))
        .withColumn("shards", F.least(F.lit(MAX_SHARDS), F.floor(F.col("source_size") / WORDS_PER_SHARD) + 1))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "mixing")

    order = F.xxhash64(F.lit(seed), "doc_id")
    # The caller's columns travel as one, whatever their names.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.col("source").alias("own_source"), "size")
    placed = (rows.join(shares, F.col("own_source").eqNullSafe(F.col("source")))
              .select("row", "doc_id", "size", "source_no", "source_size", "target", "block_words", "blocks",
                      order.alias("_order"), F.pmod(order, F.col("shards")).alias("_shard")))
    up_to = Window.partitionBy("source_no").orderBy("_shard")
    after = F.sum("words").over(up_to)
    quota = lambda words: F.floor(F.col("blocks") * words / F.col("source_size") + 0.5)
    shards = (placed.groupBy("source_no", "_shard", "source_size", "blocks").agg(F.sum("size").alias("words"))
              .withColumn("quota", quota(after) - quota(after - F.col("words")))
              .select("source_no", "_shard", "words", "quota"))

    want = F.least(F.col("quota") * F.col("block_words"), F.col("words") * max_repeat)
    start = F.pmod(F.xxhash64(F.lit(seed), "source_no", "_shard"), F.ceil(F.col("words") / F.col("block_words"))) \
        * F.col("block_words")
    running = Window.partitionBy("source_no", "_shard").orderBy("_order", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_end")
    begin, run_end = end - F.col("size"), F.col("_start") + F.col("_rest")
    part = (overlap(begin, end, F.col("_start"), F.least(run_end, F.col("words")))
            + overlap(begin, end, F.lit(0), run_end - F.col("words")))
    return (placed.join(shards, ["source_no", "_shard"])
            .withColumn("_end", F.sum("size").over(running))
            .withColumn("_want", want).withColumn("_start", start)
            .withColumn("_rest", F.coalesce(F.col("_want") % F.col("words"), F.lit(0)))
            .withColumn("taken", F.when(F.col("size") > 0, F.floor(F.col("_want") / F.col("words")) * F.col("size") + part)
                        .otherwise(0).cast("long"))
            .select("row.*", "source_size", "target", "taken"))
