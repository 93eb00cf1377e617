"""The corpus operators applied to whole tables: ``job(spark, tables_dir)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm import (decontamination, exact_dedup, jaccard_join, license_scan, mixing, quality, secret_scan, sharding,
                          simhash, substring_dedup, token_alignment, token_files)
from snaplake.sources.tables import read_table, table_path

SHARDS = 8
# Weights 3, 1 and 2 in turn: the first kind of source gains over the run, the second fades out.
CURRICULUM = [mixing.Schedule(2, 4), mixing.Schedule(1.5, 0.5), mixing.Schedule(2, 2)]


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    rows = sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the largest id of each stays."""
    rows = exact_dedup.deduplicate(spark, table_path(tables_dir, "documents"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in the documents."""
    rows = decontamination.find_contamination(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a training mix of one and a half times the corpus takes from each document, in training order."""
    rows = mixing.mix_sources(read_table(spark, tables_dir, "documents"), CURRICULUM)
    rows = rows.select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"))
    return rows.orderBy(F.col("position").asc_nulls_last(), "doc_id")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits at most."""
    rows = simhash.find_near_duplicates(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that have four fifths of their five-word shingles in common."""
    return jaccard_join.find_similar_documents(read_table(spark, tables_dir, "documents"))


def write_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents in files, and what the files hold of each document."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.write_and_read(read_table(spark, tables_dir, "documents"), tokenizer)


def align_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer go together in each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.score_alignment(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                           os.path.join(folder, "piece_bpe_32k.model"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document and whether it is good enough."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents: how many of each pattern, and where all of them are."""
    rows = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    patterns = ("assign", "access", "hex")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*patterns))
    return rows.select("doc_id", *map(count, patterns), F.sha2(written(by_pattern), 256).alias("base_sha256"),
                       written(F.col("spans")).alias("spans"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in the documents."""
    rows = license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages of 13 words that an earlier one has."""
    rows = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", "kept_sha256")
