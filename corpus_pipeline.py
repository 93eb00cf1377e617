"""Prepares the ``documents`` table for training, stage by stage.

Every stage takes the documents that the one before it kept and, but for the
last, returns documents again.  Each result is written to the shared work folder
and read back, so a later failure repeats no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm import decontamination, jobs, mixing, quality, simhash, token_files
from snaplake.llm.frames import saved
from snaplake.llm.toxicity import toxicity
from snaplake.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_id``, which the first stage adds: ids may be missing, and whole rows repeated."""
    if "row_id" in docs.columns:
        return docs
    return saved(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered_documents")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts and that are not abusive, each with a ``row_id`` of its own."""
    scorer = quality.learn_quality(docs)
    good = (scorer.column(docs["text"]) >= 0.5) & (toxicity(docs["text"]) < 0.5)
    return docs.where(good).withColumn("row_id", F.monotonically_increasing_id())


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, if any has one."""
    docs = _numbered(docs)
    groups = simhash.find_near_duplicates(docs, id_col="row_id").select(F.col("doc_id").alias("row_id"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"].alias("row_id")
    kept = groups.join(docs.select("row_id", "doc_id"), "row_id").groupBy("component_id").agg(first)
    return docs.join(kept, "row_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    clean = found.where("n_hit = 0").select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
    same = docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_text_hash"))
    return docs.join(clean, same, "left_semi")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the training mix takes it, with the ``position`` of each copy in the training run."""
    docs = _numbered(docs)
    mix = mixing.mix_sources(docs, jobs.CURRICULUM, row_col="row_id").select(
        "row_id", F.explode("positions").alias("position"))
    return docs.join(mix, "row_id").drop("row_id").orderBy("position", "doc_id")


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents in files, in training order; returns where each document's ids are."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.write_and_read(docs, tokenizer, order_col="position")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_target_weights),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
