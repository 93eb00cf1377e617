"""The trie of conversations that begin alike, with totals for every node.

Conversations are sorted by their turns, so the members of a node follow each
other, and dealt over shards at splitters taken from a sample.  A node can only
reach beyond its shard if it lies on the path of a splitter.  The splitters' paths
form the skeleton, a small trie that every task knows.  A shard finishes all other
nodes in one pass over its sorted rows.  For skeleton nodes it returns what it
found, and these parts are added up afterwards.

A node's conversations are told apart by their ids, too, so even a conversation
that a third of all others repeat is spread over many shards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.llm.frames import saved, spaced_word_count

SHARD_CONVERSATIONS = 100_000
SAMPLE = 20  # sampled conversations for each shard

PART = ("skeleton int, parent int, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, first_end long, ends string")
NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


class Skeleton:
    """The trie of some paths.  Nodes are numbered so that parents come before their children; 0 is the root."""

    def __init__(self, paths: list[list[int]], words: list[list[int]]):
        self.children: dict[tuple[int, int], int] = {}
        self.parent, self.words, self.depth = [-1], [0], [0]
        for path, counts in zip(paths, words):
            at = 0
            for turn, count in zip(path, counts):
                if (at, turn) not in self.children:
                    self.children[at, turn] = len(self.parent)
                    self.parent.append(at)
                    self.words.append(count)
                    self.depth.append(self.depth[at] + 1)
                at = self.children[at, turn]

    def totals(self, parts: dict[int, tuple[int, int, int, int, int]]) -> list[tuple]:
        """A row (skeleton, conv_id, depth, parent_conv_id, n_convs, ...) per node from the sums of all shards.

        ``parts`` holds each node's smallest member, members, and its children,
        leaves and saved words outside the skeleton.
        """
        n = len(self.parent)
        children, leaves, saved_words = [0] * n, [0] * n, [0] * n
        for at in reversed(range(n)):
            _, members, own_children, own_leaves, own_saved = parts[at]
            children[at] += own_children
            leaves[at] += own_leaves
            leaves[at] = leaves[at] or 1
            saved_words[at] += own_saved + (members - 1) * self.words[at]
            if at:
                up = self.parent[at]
                children[up] += 1
                leaves[up] += leaves[at]
                saved_words[up] += saved_words[at]
        return [(at, parts[at][0], self.depth[at], parts[self.parent[at]][0] if at else None, parts[at][1],
                 children[at], leaves[at], saved_words[at]) for at in range(n)]


class _Node:
    """An open node on the path of the row at hand."""

    __slots__ = ("turn", "words", "skeleton", "conv_id", "members", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, turn: int, words: int, skeleton: int | None):
        self.turn, self.words, self.skeleton = turn, words, skeleton
        self.conv_id, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends: list[int] = []
        self.waiting: list[list] = []  # finished children, which lack this node's smallest member

    def close(self, depth: int, up: _Node | None) -> list[list]:
        """Adds this node to its parent and returns rows in the form of PART."""
        rows, self.waiting = self.waiting, []
        for row in rows:
            row[4] = self.conv_id
        if up:
            up.members += self.members
            up.conv_id = self.conv_id if up.conv_id is None else min(up.conv_id, self.conv_id)
        first, ends = self.ends[0] if self.ends else None, ",".join(map(str, self.ends))
        if self.skeleton is not None:
            rows.append([self.skeleton, None, self.conv_id, depth, None, self.members, self.children, self.leaves,
                         self.saved, first, ends])
            return rows
        self.leaves = self.leaves or 1
        self.saved += (self.members - 1) * self.words
        up.children += 1
        up.leaves += self.leaves
        up.saved += self.saved
        row = [None, up.skeleton, self.conv_id, depth, None, self.members, self.children, self.leaves, self.saved,
               first, hashlib.sha256(ends.encode()).hexdigest()]
        (rows if up.skeleton is not None else up.waiting).append(row)
        return rows


def shard_nodes(rows: Iterator[tuple[int, list[int], list[int], int]], skeleton: Skeleton) -> Iterator[list]:
    """Nodes, or parts of skeleton nodes, of rows (shard, path, words, conv_id) in this order."""
    open_nodes: list[_Node] = []
    shard = None

    def close_to(depth: int) -> Iterator[list]:
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            yield from node.close(len(open_nodes), open_nodes[-1] if open_nodes else None)

    for here, path, words, conv_id in rows:
        if here != shard:
            yield from close_to(0)
            open_nodes.append(_Node(0, 0, 0))
            shard = here
        common = 0
        while common < len(path) and common + 1 < len(open_nodes) and open_nodes[common + 1].turn == path[common]:
            common += 1
        yield from close_to(common + 1)
        for turn, count in zip(path[common:], words[common:]):
            up = open_nodes[-1].skeleton
            open_nodes.append(_Node(turn, count, None if up is None else skeleton.children.get((up, turn))))
        node = open_nodes[-1]
        node.members += 1
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        node.ends.append(conv_id)
    yield from close_to(0)


def turn_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path, words): the hashes and word counts of each conversation's turns in order."""
    text = lambda name: F.coalesce(name, F.lit(""))
    turn = F.struct("turn", F.xxhash64(text("role"), text("text")).alias("hash"), spaced_word_count(F.col("text")).alias("words"))
    rows = turns.select("conv_id", turn.alias("turn")).unionByName(
        conversations.select("conv_id", F.lit(None).alias("turn")))
    paths = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return paths.select("conv_id", F.col("turns.hash").alias("path"), F.col("turns.words").alias("words"))


def _digests(parts: DataFrame) -> DataFrame:
    """(skeleton, ends_sha256): the digest of ids that lie in several rows, read in order and never held together."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            for node, ends in zip(batch["skeleton"].to_pylist(), batch["ends"]):
                if node != name:
                    if state:
                        yield pa.RecordBatch.from_pylist([{"skeleton": name, "ends_sha256": state.hexdigest()}], schema)
                    name, state = node, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ends.as_py().encode())
        if state:
            yield pa.RecordBatch.from_pylist([{"skeleton": name, "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("skeleton", pa.int32()), ("ends_sha256", pa.string())])
    rows = parts.where("first_end IS NOT NULL").select("skeleton", "first_end", "ends")
    return rows.repartition("skeleton").sortWithinPartitions("skeleton", "first_end").mapInArrow(
        digest, "skeleton int, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, *, shards: int | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has the columns conv_id, turn, role and text.  Turns are in the
    order of ``turn``, NULL first; those that share it are in a fixed order of
    their own.  NULL roles and texts count as empty.  ``conversations`` (conv_id)
    may name conversations without turns.

    A node of depth d stands for the first d turns of its members:

    * ``conv_id``: its smallest member; with ``depth`` it names the node
    * ``parent_conv_id``: the smallest member of the node one turn shorter
    * ``n_convs``, ``n_children``, ``n_leaves``: members, children, and childless nodes below or at it
    * ``saved_tokens``: words that need no second reading below or at it when every node is read once
    * ``ends_sha256``: digest of the ids that end here, ascending and joined by commas

    Rows without conv_id are left out.  Repeated rows are turns of their own.
    Tables without conversations give no rows.  One conversation's turns, as
    hashes, must fit in a task's memory.
    """
    spark = turns.sparkSession
    ids = (turns if conversations is None else conversations).select("conv_id")
    paths = saved(turn_paths(turns, ids), "turn_paths")
    n = paths.count()
    if not n:
        return spark.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                                         "n_leaves long, saved_tokens long, ends_sha256 string")
    shards = shards or max(spark.sparkContext.defaultParallelism, -(-n // SHARD_CONVERSATIONS))
    sample = paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLE * shards).collect()
    sample = sorted((row.path, row.conv_id, row.words) for row in sample)
    chosen = [sample[len(sample) * i // shards] for i in range(1, shards)]
    splitters = [row[:2] for row in chosen]
    skeleton = spark.sparkContext.broadcast(Skeleton([row[0] for row in chosen], [row[2] for row in chosen]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
            shard = pa.array([bisect_right(splitters, row) for row in rows], pa.int32())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], ["shard", *batch.schema.names])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PART.split(", ")]
        waiting = []
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("shard", "path", "words", "conv_id"))))
        for row in shard_nodes(rows, skeleton.value):
            waiting.append(row)
            if len(waiting) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), types)], names)
                waiting = []
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), types)], names)

    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    types = [kinds[field.split()[1]] for field in PART.split(", ")]
    dealt = paths.mapInArrow(deal, "shard int, conv_id long, path array<long>, words array<long>")
    dealt = dealt.repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
    parts = saved(dealt.mapInArrow(finish, PART), "trie_parts")

    of_skeleton = parts.where("skeleton IS NOT NULL")
    sums = of_skeleton.groupBy("skeleton").agg(F.min("conv_id"), *(F.sum(c) for c in (
        "n_convs", "n_children", "n_leaves", "saved_tokens"))).collect()  # as many rows as the skeleton has nodes
    upper = spark.createDataFrame(skeleton.value.totals({row[0]: tuple(row)[1:] for row in sums}),
                                  "skeleton int, conv_id long, depth long, parent_conv_id long, n_convs long, "
                                  "n_children long, n_leaves long, saved_tokens long")
    none = F.lit(hashlib.sha256().hexdigest())
    top = upper.join(_digests(of_skeleton), "skeleton", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
    parents = upper.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("above"))
    lower = parts.where("skeleton IS NULL").join(F.broadcast(parents), "parent", "left")
    lower = lower.withColumns({"parent_conv_id": F.coalesce("parent_conv_id", "above"), "ends_sha256": F.col("ends"),
                               "depth": F.col("depth").cast("long")})
    return top.select(*NODE).unionByName(lower.select(*NODE))
