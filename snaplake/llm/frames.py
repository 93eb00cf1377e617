"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.session import new_work_dir

# Words are what stands between ASCII white space (space, tab, line breaks).
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: what follows survives lost executors without computing
    ``df`` again, and Spark knows the table's real size when it plans joins.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spaced_word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z only.  ``lower`` does just that for ASCII texts, and faster."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, one value at a time; equal values must follow each other."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch[key].to_numpy()
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for start, stop in zip(edges, edges[1:]):
            if waiting and start < stop and waiting[-1][key][-1].as_py() != values[start]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            if start < stop:
                waiting.append(batch.slice(start, stop - start))
    if waiting:
        yield pa.Table.from_batches(waiting)


FILTER_BITS = 1 << 26


def may_have(df: DataFrame, column: str, keys: DataFrame, *, without: bool = False) -> DataFrame:
    """The rows whose ``column`` (a long) may be in ``keys``, or with ``without`` all other rows.

    Tasks test each row against a bit map of fixed size, so rows that a join would
    drop anyway are never moved.  The more keys there are, the more rows pass that
    have none of them.  NULL passes like a key.
    """
    place = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))
    words = keys.select(F.col(keys.columns[0]).alias("key")).select(place.alias("place")).groupBy(
        F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = df.sparkSession.sparkContext.broadcast(bits)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["_place"].to_numpy()
            found = (shared.value[at >> 6] >> (at & 63)) & 1 == 1
            yield batch.filter(pa.array(found != without)).drop_columns(["_place"])

    placed = df.withColumn("_place", F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)))
    return placed.mapInArrow(test, df.schema)
