"""Benchmark decontamination by a prefix-filtered join.

A benchmark item leaks into a document when a window of consecutive item words
occurs there.  All words of a window must match, so any one of them suffices to
find it: the join uses only the word of each window that is rarest in the whole
corpus.  Neighbouring windows mostly share that word, so an item has few such
anchors.  From an anchor's place in the document, the words on both sides are
compared as far as the window can reach.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from snaplake.llm.frames import ascii_lower, saved

# Words are what stands between ASCII characters other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANCHOR_BYTES = 32 * 1024 * 1024  # anchors sent to every executor at a time


def lower_words(text: Column) -> Column:
    """Words of the text with A to Z in lower case; none for NULL."""
    words = F.split(ascii_lower(text), SEPARATORS)
    return F.coalesce(F.array_remove(words, ""), F.array().cast("array<string>"))


def find_anchors(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """(word_hash, word, item_id, length, before, after) per anchor of each item.

    ``before`` and ``after`` hold the item's words on both sides, the nearest first.
    """
    items = items.where(F.size("words") > 0).withColumn("item", F.monotonically_increasing_id())
    items = saved(items, "benchmark_items")
    words = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    vocabulary = saved(words.select(F.xxhash64("word").alias("word_hash")).distinct(), "benchmark_words")
    counts = (docs.select(F.explode(lower_words(F.col("text"))).alias("word"))
              .select(F.xxhash64("word").alias("word_hash")).join(vocabulary, "word_hash")
              .groupBy("word_hash").agg(F.count(F.lit(1)).alias("uses")))
    words = words.withColumn("word_hash", F.xxhash64("word")).join(counts, "word_hash", "left")
    length = F.least(F.lit(window), F.col("n"))
    rarity = F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word_hash", "at")
    # The rarest word of the window that starts here; windows end with the item.
    rarest = F.min(rarity).over(W.partitionBy("item").orderBy("at").rowsBetween(0, window - 1))
    anchors = (words.withColumns({"length": length, "anchor": rarest}).where("at + length <= n AND anchor.uses > 0")
               .select("item", "length", "anchor.word_hash", "anchor.at").distinct())
    left = F.expr("reverse(slice(words, greatest(at - length + 2, 1), least(length - 1, at)))")
    right = F.expr("slice(words, at + 2, length - 1)")
    return anchors.join(items, "item").select(
        "word_hash", F.expr("words[at]").alias("anchor_word"), "item_id", "length", left.alias("before"),
        right.alias("after"))


def _common(doc_words: Column, item_words: Column) -> Column:
    """How many words agree before the first difference."""
    first = F.array_position(F.zip_with(doc_words, item_words, lambda a, b: a.eqNullSafe(b)), F.lit(False))
    return F.when(first == 0, F.size(item_words)).otherwise(first - 1).cast("int")


def _matches(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Places where an item window occurs, and one row without a match per document at least."""
    spots = texts.select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("at", "word"))
    spots = spots.withColumn("word_hash", F.xxhash64("word"))
    found = spots.join(F.broadcast(anchors), "word_hash", "left")
    nearest = F.expr("reverse(slice(words, greatest(at - size(before) + 1, 1), least(size(before), at)))")
    following = F.expr("slice(words, at + 2, size(after))")
    # Only these few rows copy their document's words; no later filter, or Spark would merge it into
    # this one, whose code would then no longer be compiled together with the join.
    found = found.where("coalesce(at, 0) = 0 OR anchor_word = word")
    found = found.withColumns({
        "left": F.when(F.col("anchor_word") == F.col("word"), _common(nearest, F.col("before"))),
        "right": F.when(F.col("anchor_word") == F.col("word"), _common(following, F.col("after")))})
    whole = F.col("left") + F.col("right") + 1 >= F.col("length")
    return found.select("doc_id", "text_hash", F.size("words").alias("n_words"),
                        F.when(whole, F.col("item_id").cast("string")).alias("item_id"),
                        F.when(whole, F.expr("sequence(at - left, at + right)")).alias("hit"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """One row (doc_id, text_hash, n_words, n_hit, item_ids) per document.

    A window is ``window`` consecutive words of an item, or all of a shorter
    item.  ``n_hit`` counts the document's words inside any occurrence of a
    window, ``item_ids`` lists the items with an occurrence, sorted as strings.

    NULL and wordless texts have no words and hit nothing.  Items without an id
    count as hits but are not listed.  Documents equal in id and text share one
    row.  Without items nothing is hit; without documents there are no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_id_col).alias("item_id"), lower_words(F.col(item_text_col)).alias("words"))
    anchors = saved(find_anchors(items, docs, window), "benchmark_anchors")
    width = 64 + F.length("anchor_word") + sum(
        F.octet_length(F.array_join(side, "-")) + 16 * F.size(side) for side in ("before", "after"))
    blocks = 1 + (anchors.agg(F.sum(width)).first()[0] or 0) // ANCHOR_BYTES
    # One pass for each block of anchors that fits into memory; benchmarks mostly need a single one.
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lower_words(F.col("text")).alias("words"))
    found = reduce(DataFrame.unionByName, [
        _matches(texts, anchors.where(F.pmod("word_hash", F.lit(blocks)) == block)) for block in range(blocks)])
    hits = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_set("hit").alias("hits"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return hits.select("doc_id", "text_hash", "n_words",
                       F.size(F.array_distinct(F.flatten("hits"))).cast("long").alias("n_hit"), "item_ids")
