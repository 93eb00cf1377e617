"""Mixing of sources to target weights along a training curriculum.

Each source's weight changes linearly over the training run.  The integral of
that schedule is the source's share of the mix; inverting its cumulative demand
for words gives every document its place in the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from snaplake.llm.frames import saved, spaced_word_count

BINS = 1024  # a source's documents are numbered in this many independent pieces


@dataclass(frozen=True)
class Schedule:
    """Weight of a source at the start and at the end of training, linear between."""

    start: float
    end: float

    @property
    def weight(self) -> float:
        """Integral over the whole run."""
        return (self.start + self.end) / 2


def source_targets(sizes: DataFrame, schedules: list[Schedule], share: float, max_repeats: float) -> DataFrame:
    """Adds start, end and target to one row (source, source_size) per source.

    Sources in code-point order, NULL last, take the schedules in turn.  They
    divide ``share`` times all words by weight.  No target exceeds
    ``max_repeats`` times its source; the excess goes to the others by weight.
    All targets thus are min(limit, level * weight) for one common level: the
    sources that reach their limit are those with the smallest limit per weight.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = F.element_at(F.array(*[F.struct(F.lit(float(s.start)).alias("start"), F.lit(float(s.end)).alias("end"),
                                           F.lit(float(s.weight)).alias("weight")) for s in schedules]),
                        (turn % len(schedules) + 1).cast("int"))
    rows = sizes.withColumn("schedule", pick).select("source", "source_size", "schedule.*")
    rows = rows.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    everything = W.partitionBy()
    # A source of weight 0 takes nothing and comes last.
    by_limit = W.orderBy(F.try_divide("limit", "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    filled = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.try_divide(F.sum("source_size").over(everything) * F.lit(float(share)) - filled, weight_left)
    # The level if this source and all after it stay below their limits; the first for which that holds counts.
    rows = rows.withColumns({"level": level, "place": F.row_number().over(by_limit)})
    settled = F.min(F.when((F.col("weight") > 0) & (F.col("level") * F.col("weight") <= F.col("limit")), F.struct("place", "level"))).over(
        everything)["level"]
    target = F.least(F.col("limit"), F.coalesce(settled * F.col("weight"), F.col("limit")))
    target = F.when(F.col("weight") > 0, target).otherwise(0.0)
    return rows.withColumn("target", target).select("source", "source_size", "start", "end", "target")


def training_position(demand: Column, start: Column, end: Column) -> Column:
    """Time in [0, 1] by which a linear schedule has asked for the part ``demand`` of its words."""
    pace = start + F.sqrt(start * start + (end * end - start * start) * demand)
    return F.coalesce(F.try_divide(demand * (start + end), pace), F.lit(0.0))  # nothing asked for yet: the beginning


def mix_sources(docs: DataFrame, schedules: list[Schedule], *, share: float = 1.5, max_repeats: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                row_col: str | None = None) -> DataFrame:
    """One row per document: doc_id, text_hash, size, source_size, target, taken and positions.

    ``size`` counts white-space separated words, ``taken`` the words that the
    mix takes from the document, whole copies only, and ``positions`` holds the
    place in the training run, from 0 to 1, of each copy.  A source's documents
    follow each other in a fixed random order, over and over, until its target
    is met to within half a document.

    NULL texts have no words; they follow the same order, taking nothing.  A
    NULL source is a source of its own, sorted last.  Repeated rows are separate
    documents; a ``row_col`` that tells them apart is returned as row_id.  An
    empty table gives no rows.
    """
    row_id = ["row_id"] if row_col else []
    order = F.xxhash64(F.lit("order"), F.col(id_col), F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                       F.col(source_col).alias("source"), spaced_word_count(F.col(text_col)).alias("size"),
                       order.alias("order"), *[F.col(row_col).alias(name) for name in row_id])
    rows = saved(rows.withColumn("bin", F.pmod("order", F.lit(BINS))), "mix_sizes")

    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    bins = bins.withColumn("bin_start", F.sum("bin_size").over(W.partitionBy("source").orderBy("bin")) - F.col("bin_size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, schedules, share, max_repeats)
    bins = bins.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        F.col("b.source").alias("of_source"), F.col("b.bin").alias("of_bin"), "bin_start", "source_size", "start",
        "end", "target")

    inside = W.partitionBy("source", "bin").orderBy("order", "doc_id", "text_hash").rowsBetween(W.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("size").over(inside))
    rows = rows.join(bins, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bin") == F.col("of_bin")))
    middle = F.col("bin_start") + F.col("upto") - F.col("size") / 2
    copies = F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.ceil(
        (F.col("target") - middle) / F.col("source_size")))).otherwise(0).cast("int")
    rows = rows.withColumn("middle", middle).withColumn("copies", copies)
    place = lambda turn: training_position(
        (turn * F.col("source_size") + F.col("middle")) / F.col("target"), F.col("start"), F.col("end"))
    turns = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(
        F.array().cast("array<int>"))
    return rows.select("doc_id", "text_hash", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).cast("long").alias("taken"),
                       F.transform(turns, place).alias("positions"), *row_id)
