"""Named queries over the `documents` table: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ccdaspark.llm import (language, licenses, mixing, near_duplicates, packing, quality, repeated_passages, secrets, suffix_tree,
                           token_counts)
from ccdaspark.llm.words import word_count
from ccdaspark.sources.tables import read_table, stored

VOCABULARY = "byte_bpe_50k.json"


def vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens, each with a checksum of its token ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 5, 2, 1 takes."""
    sizes = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(stored(sizes, "sizes")).select("doc_id", "size", "source_size", "target", "taken")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in each document, with counts and a digest of those of the three base kinds."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["place"] < len(secrets.BASE_RULES))
    return found.select("doc_id", *[count(r.kind) for r in secrets.BASE_RULES],
                        F.sha2(secrets.described(base), 256).alias("base_sha256"),
                        secrets.described(F.col("secrets")).alias("spans"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 words that an earlier document has."""
    left = repeated_passages.without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and longest-match tokens of each document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of each document, by four-word shingles and a similarity of 0.8."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=80)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document and whether quality rules, weighed by their agreement, keep it."""
    rated = quality.rate_quality(read_table(spark, data_dir, "documents"), ["doc_id"])
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "quality")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in each document: the closest one, its Dice coefficient, and all by line."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    best = F.array_max(F.transform("licenses", lambda x: F.struct(x["dice"].alias("dice"), (-x["line"]).alias("first"),
                                                                  x["license"].alias("license"))))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"), best["license"].alias("license"),
                        best["dice"].alias("dice"), "licenses")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each document under a suffix tree learned from four fifths of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = suffix_tree.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
