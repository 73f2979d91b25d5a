"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    decontamination,
    html_text,
    license_scan,
    line_dedup,
    merkle,
    ngram_join,
    packing,
    quality,
    quality_rules,
    resampling,
    sharding,
    toxicity,
    warc,
)
from tidewater.session import read_table, run_folder


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that occurred before, and how many lines went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, removed="lines_removed")


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.packed_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the overlap."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return decontamination.benchmark_overlaps(docs, benchmark)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 percent of their four-word shingles."""
    return ngram_join.similar_components(read_table(spark, data_dir, "documents"), rule=ngram_join.Rule(4, 85))


def pages_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back, with the digest of what was read."""
    files = warc.write_archives(read_table(spark, data_dir, "pages"), run_folder(spark, "archives"))
    found = warc.read_archives(files)
    columns = "payload_bytes", "payload_digest", "record_type"
    return found.select(F.col("page_key").cast("long").alias("page_id"), *columns, F.col("refers_to").cast("long").alias("refers_to"), "url")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each kind of toxicity for every document."""
    return toxicity.toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def licences_stated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states."""
    return license_scan.scan(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current policy for every document."""
    entries = quality_rules.ledger(read_table(spark, data_dir, "documents"))
    base = quality_rules.passes(quality_rules.POLICIES["base"])
    measured = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    kept = quality_rules.passes(quality_rules.POLICIES["2"])
    return entries.select("doc_id", *measured, (~base).alias("base_failed"), (base & kept).alias("kept"), "failures")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.main_text(read_table(spark, data_dir, "pages"))


def documents_proven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest, group root and proof of every document, and whether a copy that may have changed still fits.

    In the copy, every fifth document (by checksum of its id) has lost its capitals.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, merkle.leaf(*fields, small))
    leaves = docs.select("doc_id", "source", merkle.leaf(*fields, "text").alias("leaf"), changed.alias("found"))
    rows = merkle.proofs(merkle.build(leaves))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step.before, step.after)), "")
    rows = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), merkle.folded(F.coalesce("found", "leaf"), "proof").alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # The text's checksum takes its place; what is grouped and measured is the text.
    placed = sharding.even_shards(docs, 40, keep=[F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's language, and the rank of the 5 percent drawn."""
    found = resampling.drawn(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
