"""Sharding by a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of cells.  A document belongs to
the first node clockwise of its hash; what a full shard cannot take continues
clockwise to the next shard with room.  Loads are therefore bounded by
construction, while most documents keep their shard when the number of shards
changes.

Room is given out per ring cell, so this part works on at most ``cells`` rows
however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from snaplake.llm.frames import saved

ROUNDS_PER_PLAN = 8  # overflow rounds planned together before looking whether any row is left


def hash_ring(spark: SparkSession, shards: int, virtual_nodes: int, cells: int) -> DataFrame:
    """(cell, preference): for each ring cell all shards in clockwise order."""
    nodes = (spark.range(shards * virtual_nodes)
             .select((F.col("id") % shards).cast("int").alias("shard"),
                     F.floor(F.col("id") / shards).alias("replica"))
             .select("shard", F.pmod(F.xxhash64("shard", "replica"), F.lit(cells)).alias("cell"))
             .groupBy("cell").agg(F.min("shard").alias("shard")))
    clockwise = W.orderBy("cell")  # ring metadata: at most shards * virtual_nodes rows
    whole = clockwise.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    nodes = nodes.select(
        "cell", F.row_number().over(clockwise).alias("place"),
        F.coalesce(F.lag("cell").over(clockwise), F.max("cell").over(whole) - cells).alias("previous"),
        F.collect_list("shard").over(whole).alias("owners"))
    from_here = F.concat(F.expr("slice(owners, place, size(owners))"), F.expr("slice(owners, 1, place - 1)"),
                         F.sequence(F.lit(0), F.lit(shards - 1)))
    arcs = nodes.select(F.explode(F.sequence(F.col("previous") + 1, F.col("cell"))).alias("cell"),
                        F.array_distinct(from_here).alias("preference"))
    return arcs.select(F.pmod("cell", F.lit(cells)).alias("cell"), "preference")


def _place_cells(loads: DataFrame, shards: int, room: int) -> DataFrame:
    """(cell, first, n, shard, slot): ranks [first, first + n) of a cell go to ``shard`` from ``slot`` on.

    One round per place in the preference lists: each shard keeps what it has,
    takes new ranks in ring order while it has room, and passes the rest on.
    """
    capacity = F.floor((F.lit(room) + shards - 1 - F.col("shard")) / shards)
    rows = loads.select("cell", "preference", F.lit(0).cast("long").alias("first"), F.col("count").alias("n"),
                        F.col("preference")[0].alias("shard"), F.lit(None).cast("long").alias("slot"))
    for turn in range(1, shards + 1):
        before = F.sum("n").over(W.partitionBy("shard").orderBy(F.col("slot").asc_nulls_last(), "cell")) - F.col("n")
        fits = F.greatest(F.lit(0), F.least("n", capacity - F.col("before")))
        rows = rows.withColumn("before", before).withColumn(
            "fits", F.when(F.col("slot").isNotNull(), F.col("n")).otherwise(fits).cast("long"))
        kept = F.struct("first", F.col("fits").alias("n"), "shard", F.coalesce("slot", "before").alias("slot"))
        passed_on = F.struct((F.col("first") + F.col("fits")).alias("first"), (F.col("n") - F.col("fits")).alias("n"),
                             F.get("preference", F.lit(turn)).alias("shard"), F.lit(None).cast("long").alias("slot"))
        rows = (rows.select("cell", "preference", F.explode(F.array(kept, passed_on)).alias("part"))
                .select("cell", "preference", "part.*").where("n > 0"))
        if turn % ROUNDS_PER_PLAN == 0 and turn < shards:
            rows = saved(rows, "shard_loads")
            if rows.where("slot IS NULL").isEmpty():
                break
    return rows.select("cell", "first", "n", "shard", "slot")


def assign_shards(docs: DataFrame, shards: int, *, load_factor: float = 1.0, virtual_nodes: int = 128,
                  cells: int = 65_536, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, size, text_crc32, shard, slot) per document.

    ``size`` is the text's UTF-8 bytes plus one.  No shard holds more than its
    part of ``load_factor`` times all rows: with 1.0, row counts differ by one
    at most.  ``slot`` numbers a shard's rows from 0 without gaps.

    A NULL text counts as empty (and has no checksum); NULL ids are one key.
    Rows with the same id share a ring cell, and rows equal in id and text may
    swap slots.  An empty table gives no rows.
    """
    cell = F.pmod(F.xxhash64(F.col(id_col)), F.lit(cells)).alias("cell")
    loads = docs.select(cell).groupBy("cell").count()
    room = int(-(-docs.count() * load_factor // 1))
    ring = hash_ring(docs.sparkSession, shards, virtual_nodes, cells)
    placed = _place_cells(loads.join(ring, "cell"), shards, room)
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), cell,
                       (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    in_cell = W.partitionBy("cell").orderBy(F.xxhash64("doc_id"), "doc_id", "size", "text_crc32")
    rows = rows.withColumn("rank", F.row_number().over(in_cell) - 1)
    here = (rows["cell"] == placed["cell"]) & (rows["rank"] >= placed["first"]) & (
        rows["rank"] < placed["first"] + placed["n"])
    return rows.join(placed, here).select(
        "doc_id", "size", "text_crc32", placed["shard"].cast("int").alias("shard"),
        (placed["slot"] + rows["rank"] - placed["first"]).alias("slot"))
