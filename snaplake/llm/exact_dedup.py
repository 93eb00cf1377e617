"""Exact deduplication with a stateful stream.

The documents stream through a keyed aggregation whose state lives in RocksDB,
on disk, and never expires.  Per digest it retains the id and the location of
the document to keep and how many documents had that digest.  A digest seen
more than once is only a hint: the whole texts are compared before a document
counts as a copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.frames import saved
from snaplake.session import new_work_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(rows: DataFrame, digest: Callable[[Column], Column], id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.struct(F.col(id_col).alias("doc_id"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    return rows.select(place.alias("place"), text.alias("text"), digest(text).alias("digest"))


def run_stream(stream: DataFrame, checkpoint: str, digest: Callable[[Column], Column] = sha256_hex, *,
               id_col: str = "doc_id", text_col: str = "text") -> None:
    """Stream every document not seen before into the state under ``checkpoint``."""
    seen = _located(stream, digest, id_col, text_col).groupBy("digest").agg(
        F.max("place").alias("keep"), F.count(F.lit(1)).alias("n"))
    query = (seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(digest, keep, n) per digest ever seen; ``keep`` has the id, file and row of the document to keep."""
    state = spark.read.format("statestore").load(checkpoint)
    keep, n = (F.col("value")[field.name] for field in state.schema["value"].dataType.fields)
    return state.select(F.col("key.digest").alias("digest"), keep.alias("keep"), n.alias("n"))


def compare_copies(docs: DataFrame, state: DataFrame, digest: Callable[[Column], Column] = sha256_hex, *,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, digest, keep_id, group_size, kept) per document, copies confirmed byte by byte."""
    rows = _located(docs, digest, id_col, text_col).join(state, "digest")
    rows = saved(rows.withColumn("text", F.when(F.col("n") > 1, F.col("text"))), "dedup_hits")
    single = rows.where("n = 1").select("place.doc_id", "digest", F.col("place.doc_id").alias("keep_id"),
                                        F.col("n").alias("group_size"), F.lit(True).alias("kept"))
    hits = rows.where("n > 1")
    keepers = hits.where("place <=> keep").select("digest", F.col("text").alias("kept_text"))
    # NULL for the bytes of the document to keep, else the text: digests may collide, texts don't.
    other = F.when(F.col("text") != F.col("kept_text"), F.col("text")).alias("other")
    compared = saved(hits.join(keepers, "digest").select("place", "digest", other), "dedup_compared")
    groups = compared.groupBy("digest", "other").agg(F.max("place").alias("keep"), F.count(F.lit(1)).alias("n"))
    same = (F.col("c.digest") == F.col("g.digest")) & F.col("c.other").eqNullSafe(F.col("g.other"))
    copies = compared.alias("c").join(groups.alias("g"), same).select(
        "c.place.doc_id", "c.digest", F.col("g.keep.doc_id").alias("keep_id"), F.col("g.n").alias("group_size"),
        F.col("c.place").eqNullSafe(F.col("g.keep")).alias("kept"))
    return single.unionByName(copies)


def stream_session(spark: SparkSession) -> SparkSession:
    """A session of the same application that keeps streaming state in RocksDB."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone"),
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else small stores reserve much disk
    }.items():
        session.conf.set(key, value)
    return session


def deduplicate(spark: SparkSession, path: str, *, checkpoint: str | None = None,
                digest: Callable[[Column], Column] = sha256_hex, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document of the Parquet table at ``path``, a file or a folder.

    Columns: doc_id, digest, keep_id, group_size and kept.  Of documents with
    identical texts the one with the largest id is kept.  With a ``checkpoint``
    folder that is used again, the stream reads only files added since.

    A NULL text counts as empty.  A NULL id is smaller than any other.  Of rows
    repeated with one id, the last by file name and row is kept.  An empty table
    gives no rows.
    """
    docs = spark.read.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    stream = stream_session(spark).readStream.schema(docs.select(id_col, text_col).schema).parquet(
        f"{folder}/{{{name}}}")  # a pattern, because a stream takes no single file
    checkpoint = checkpoint or new_work_dir(spark, "dedup_state")
    run_stream(stream, checkpoint, digest, id_col=id_col, text_col=text_col)
    return compare_copies(docs, read_state(spark, checkpoint), digest, id_col=id_col, text_col=text_col)
