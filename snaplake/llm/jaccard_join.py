"""Documents that share most of their word shingles, by a grouped prefix join.

Two sets can only be as similar as asked if they share a shingle among the
rarest of each: its prefix.  Sets of one size with one prefix form a group, and
only groups that meet under a prefix entry and whose sizes are close enough have
their members compared.

Counting every shingle would shuffle more than the corpus.  So shingles are put
into classes, named by the rarest-hashed short run of words inside them.
Neighbouring shingles mostly share a class, which halves the rows, and a class is
as rare as its text.  Rarity is that of the class, and prefixes are made of whole
classes.

Groups that meet are not listed in pairs, whose number grows with the square of a
group of copies.  Those of close sizes form a chain; what hangs together is a
cluster, and its members are compared in one place, or block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from snaplake.llm.components import connected_components, smallest_reachable
from snaplake.llm.frames import may_have, runs, saved
from snaplake.llm.recompression import Stretches
from snaplake.llm.words import lower_word_hashes, text_slices

CLASS_WORDS = 3
SPREAD_DOCS = 2048  # documents whose classes are packed together
BUCKET_CLASSES = 1_000_000  # classes counted in one place
BLOCK_BITS = 12  # documents numbered alike but for so many bits choose their prefixes together
CHAINED_ROWS = 500_000
BLOCK_SHINGLES = 1_000_000  # shingles of a cluster compared in one piece; larger clusters are compared block by block


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: row number, shingle and class, sorted by row and shingle."""
    words, lengths = lower_word_hashes(texts)
    count = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    row = np.repeat(np.arange(len(lengths)), count)
    start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + (np.cumsum(lengths) - lengths)[row]
    end = start + np.minimum(size, lengths)[row]
    stretch = Stretches(words)
    shingle = name = stretch(start, end)
    inner = size - CLASS_WORDS + 1
    if inner > 1 and len(words) >= CLASS_WORDS:
        at = np.arange(len(words) - CLASS_WORDS + 1)
        runs_of_words = stretch(at, at + CLASS_WORDS)
        full = end - start == size
        first = start[full]
        name = shingle.copy()
        name[full] = np.min([runs_of_words[first + i] for i in range(inner)], axis=0) if len(first) else first
    order = np.lexsort((shingle, row))
    row, shingle, name = row[order], shingle[order], name[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    return row[new], shingle[new], name[new]


def _key() -> F.Column:
    return F.xxhash64("doc_id", "text").alias("key")


def add_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, key, number, n, set, classes, counts) per document.

    ``number`` counts the documents of each task, ``set`` names the set of ``n``
    shingles, and ``counts`` says how many of them each class has.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for part in (part for batch in batches for part in text_slices(batch)):
            row, shingle, name = distinct_shingles(part["text"], size)
            edges = np.searchsorted(row, np.arange(len(part) + 1))
            sets = np.array([xxhash.xxh64_intdigest(shingle[a:b].tobytes()) for a, b in zip(edges, edges[1:])], np.uint64)
            order = np.lexsort((name, row))
            row, name = row[order], name[order]
            first = _starts(row, name)
            offsets = pa.array(np.searchsorted(row[first], np.arange(len(part) + 1)), pa.int32())
            counts = np.diff(np.append(first, len(row))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], part["key"], pa.array(np.arange(number, number + len(part))), pa.array(np.diff(edges)),
                pa.array(sets.view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(name[first].view(np.int64))),
                pa.ListArray.from_arrays(offsets, pa.array(counts))],
                ["doc_id", "key", "number", "n", "set", "classes", "counts"])
            number += len(part)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", _key()).mapInArrow(
        add, f"doc_id {id_type}, key long, number long, n long, set long, classes array<long>, counts array<int>")


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(new)


def _packed(key: str, of: np.ndarray, late: bool, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per run of ``of``, with that run of each column as bytes."""
    first = _starts(of)
    edges = np.append(first, len(of)).tolist()
    cut = lambda data, width: pa.array([data[width * a:width * b] for a, b in zip(edges, edges[1:])], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(of[first].astype(np.int64)), pa.array(np.full(len(first), late)),
         *(cut(column.tobytes(), column.itemsize) for column in columns.values())], [key, "late", *columns])


POSTING = {"name": "<u4", "number": "<i8", "n": "<u4", "count": "<u4"}
SHARED = {"name": "<i8", "number": "<i8", "n": "<u4", "count": "<u4", "rarity": "<i8"}


def _unpack(rows: list[dict], kinds: dict[str, str]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(row[name] for row in rows), kind) for name, kind in kinds.items()]


def _schema(key: str, kinds: dict[str, str]) -> str:
    return f"{key} long, late boolean, " + ", ".join(f"{name} binary" for name in kinds)


def shared_classes(sets: DataFrame) -> DataFrame:
    """The classes that several documents have, packed by blocks of documents.

    Classes go to buckets, packed, and are counted there.  A name of 32 bits is
    enough within a bucket: should two classes share it, a few more documents are
    compared.  Documents that share a class within a task's batch come late, after
    all counts, and are never held together, however many there are.
    """
    total = sets.agg(F.sum(F.size("classes"))).first()[0] or 0
    buckets = max(64, total // BUCKET_CLASSES)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, SPREAD_DOCS) for batch in batches for at in range(0, len(batch), SPREAD_DOCS)):
            one = np.zeros(len(batch), bool)  # of copies, one counts
            one[np.unique(batch["set"].to_numpy(), return_index=True)[1]] = True
            batch = batch.filter(pa.array(one))
            row = np.repeat(np.arange(len(batch)), batch["classes"].value_lengths().to_numpy())
            name = batch["classes"].flatten().to_numpy().view(np.uint64)
            bucket, name = (name >> np.uint64(32)) % np.uint64(buckets), name.astype(np.uint32)
            order = np.lexsort((name, bucket))
            first = _starts(bucket[order], name[order])
            size = np.diff(np.append(first, len(order)))
            alone = np.zeros(len(order), bool)
            alone[order[first[size == 1]]] = True
            columns = [name, batch["number"].to_numpy()[row], batch["n"].to_numpy()[row], batch["counts"].flatten().to_numpy()]
            for late, chosen in ((False, np.flatnonzero(alone)), (True, np.flatnonzero(~alone))):
                chosen = chosen[np.argsort(bucket[chosen], kind="stable")]  # neighbours of one document stay neighbours
                yield _packed("bucket", bucket[chosen], late, {
                    key: column[chosen].astype(kind) for (key, kind), column in zip(POSTING.items(), columns)})
            several = order[first[size > 1]]  # a number below 0 says how many documents come late
            members = -size[size > 1]
            yield _packed("bucket", bucket[several], False, {
                "name": name[several], "number": members.astype("<i8"), "n": np.zeros(len(members), "<u4"),
                "count": np.zeros(len(members), "<u4")})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(name: np.ndarray, number: np.ndarray, n: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
            found = rarity[np.searchsorted(known, name)]
            keep = (found > 1) & (number >= 0)
            order = np.flatnonzero(keep)
            order = order[np.argsort(number[order] >> BLOCK_BITS, kind="stable")]
            names = name.astype(np.int64) | bucket << 32
            return _packed("block", number[order] >> BLOCK_BITS, False, {
                key: column[order].astype(kind) for (key, kind), column in zip(SHARED.items(), (names, number, n, count, found))})

        def learn() -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
            columns = _unpack(waiting, POSTING)
            names, where = np.unique(columns[0], return_inverse=True)
            return names, np.bincount(where, np.where(columns[1] < 0, -columns[1], 1)).astype(np.int64), columns

        bucket, waiting, known, rarity = None, [], None, None
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            if waiting and (row["late"] or row["bucket"] != bucket):
                known, rarity, columns = learn()
                yield answer(*columns)
                waiting = []
            bucket = row["bucket"]
            if row["late"]:
                yield answer(*_unpack([row], POSTING))
            else:
                waiting.append(row)
        if waiting:
            known, rarity, columns = learn()
            yield answer(*columns)

    postings = sets.where("n > 0").select("number", "n", "set", "classes", "counts").mapInArrow(spread, _schema("bucket", POSTING))
    postings = postings.repartition("bucket").sortWithinPartitions("bucket", "late")
    return postings.mapInArrow(count, _schema("block", SHARED))


def prefixes(shared: DataFrame, percent: int) -> DataFrame:
    """(number, n, prefix) for documents whose rarest shingles are not theirs alone."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            name, number, n, count, rarity = _unpack(block.to_pylist(), SHARED)
            order = np.lexsort((name, rarity, number))
            name, number, n, count = name[order], number[order], n[order].astype(np.int64), count[order]
            first = _starts(number)
            size = np.diff(np.append(first, len(number)))
            upto = np.cumsum(count, dtype=np.int64)
            before = upto - count  # shingles in rarer classes; those that no other document has come first
            all_shared = np.add.reduceat(count, first, dtype=np.int64) if len(first) else first
            before += np.repeat(n[first] - all_shared - before[first], size)
            keep = before < n - (n * percent + 99) // 100 + 1
            name, number, n = name[keep], number[keep], n[keep]
            first = _starts(number)
            yield pa.RecordBatch.from_arrays([pa.array(number[first]), pa.array(n[first]), pa.ListArray.from_arrays(
                pa.array(np.append(first, len(number)), pa.int32()), pa.array(name))], ["number", "n", "prefix"])

    rows = shared.repartition("block").sortWithinPartitions("block")
    return rows.mapInArrow(choose, "number long, n long, prefix array<long>").select(
        "number", "n", F.sort_array("prefix").alias("prefix"))


def chain_groups(entries: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all groups under one class that a chain of close sizes connects."""
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= CHAINED_ROWS:
                table = pa.Table.from_batches(waiting)
                yield connect(table)
                waiting, size = table.slice(len(table) - 1).to_batches(), 1  # the next rows go on from here
        if waiting:
            yield connect(pa.Table.from_batches(waiting))

    def connect(table: pa.Table) -> pa.RecordBatch:
        name, n, group = (table[column].to_numpy() for column in ("class", "n", "group"))
        close = (name[1:] == name[:-1]) & (100 * n[:-1] >= percent * n[1:])
        known, at = np.unique(np.concatenate([group[:-1][close], group[1:][close]]), return_inverse=True)
        first = smallest_reachable(len(known), *np.split(at, 2))
        linked = first != np.arange(len(known))
        return pa.RecordBatch.from_arrays([pa.array(known[linked]), pa.array(known[first[linked]])], ["a", "b"])

    rows = entries.repartition("class").sortWithinPartitions("class", "n")
    return rows.mapInArrow(chain, "a long, b long")


def candidate_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """(set, cluster, n): sets whose prefixes meet, directly or through others, with close sizes."""
    groups = prefixes(shared_classes(sets), percent).withColumn("group", F.xxhash64("n", "prefix"))
    groups = saved(groups, "groups")
    entries = groups.dropDuplicates(["group"]).select(F.explode("prefix").alias("class"), "n", "group")
    clusters = connected_components(chain_groups(entries, percent)).select(
        F.col("node").alias("group"), F.col("component").alias("cluster"))
    # Members of a group alone can be similar, too.
    named = groups.join(clusters, "group", "left").select("number", F.coalesce("cluster", "group").alias("cluster"))
    return named.join(sets.select("number", "set", "n"), "number").select("set", "n", "cluster").distinct()


def link_sets(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of the first one that links lead to.  ``shingles`` holds the sets one after another.

    Sets that are linked already, directly or not, need no comparison.
    """
    number = np.unique(shingles, return_inverse=True)[1]
    starts, label = np.cumsum(sizes) - sizes, np.arange(len(sizes))
    own = np.zeros(len(number), bool)
    for at in range(len(sizes) - 1):
        if (label[at + 1:] == label[at]).all():
            continue
        mine = number[starts[at]:starts[at] + sizes[at]]
        own[mine] = True
        common = np.add.reduceat(own[number[starts[at + 1]:]], starts[at + 1:] - starts[at + 1], dtype=np.int64)
        own[mine] = False
        near = 100 * common >= percent * (sizes[at] + sizes[at + 1:] - common)
        linked = np.unique(np.append(label[at + 1:][near], label[at]))
        if len(linked) > 1:
            label[np.isin(label, linked)] = linked[0]
    return label


def link_members(docs: DataFrame, sets: DataFrame, clusters: DataFrame, size: int, percent: int, block: int) -> DataFrame:
    """Links (a, b) that connect all sets of a cluster that are similar enough."""
    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            row, shingle, _ = distinct_shingles(part["text"], size)
            edges = np.searchsorted(row, np.arange(len(part) + 1)) * 8
            data = shingle.tobytes()
            yield pa.RecordBatch.from_arrays([part["piece"], part["set"], pa.array(
                [data[a:b] for a, b in zip(edges, edges[1:])], pa.binary())], ["pieces", "set", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in runs(batches, "piece"):
            name, first = np.unique(piece["set"].to_numpy(), return_index=True)
            parts = [np.frombuffer(piece["shingles"][i].as_py(), np.uint64) for i in first]
            label = link_sets(np.concatenate(parts), np.array([len(x) for x in parts]), percent)
            linked = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(name[linked]), pa.array(name[label[linked]])], ["a", "b"])

    totals = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("total")).where("sets > 1")
    blocks = F.ceil(F.col("total") / block)
    own = F.pmod("set", blocks)  # names are hashes, so blocks are even
    pieces = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.xxhash64(
        "cluster", F.least(own, other), F.greatest(own, other)))
    members = clusters.join(totals, "cluster").select("set", pieces.alias("piece"))
    keys = sets.where("n > 0").groupBy("set").agg(F.min("key").alias("key"))
    members = saved(members.join(keys, "set"), "members")
    texts = may_have(docs.select("text", _key()), "key", members.select("key"))
    texts = texts.join(members, "key").select("piece", "set", "text")
    rows = texts.mapInArrow(add_shingles, "pieces array<long>, set long, shingles binary")
    rows = rows.select(F.explode("pieces").alias("piece"), "set", "shingles")
    return rows.repartition("piece").sortWithinPartitions("piece").mapInArrow(link, "a long, b long").distinct()


def find_similar_documents(docs: DataFrame, *, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                           text_col: str = "text", block: int = BLOCK_SHINGLES) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per document.

    A document's set holds its distinct runs of ``size`` words, or all words of a
    shorter text; words stand between ASCII white space, A to Z as lower case.
    Two documents link when the shingles they share are at least ``percent`` of
    those that either has.  ``component_id`` is the smallest id that links lead to.

    NULL and wordless texts have an empty set and link with nothing.  A NULL id is
    never the smallest; a component of such rows alone has a NULL id.  Repeated
    rows are documents of one component.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sets = saved(add_sets(docs, size), "shingle_sets")
    links = link_members(docs, sets, candidate_clusters(sets, percent), size, percent, block)
    components = connected_components(links).select(F.col("node").alias("set"), "component")
    ids = sets.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("first_id"))
    ids = ids.join(components, "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = ids.join(smallest, "component").select("set", "component_id")
    rows = sets.select("doc_id", "n", F.when(F.col("n") > 0, F.col("set")).alias("set")).join(named, "set", "left")
    return rows.select("doc_id", F.col("n").alias("n_shingles"),
                       F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
