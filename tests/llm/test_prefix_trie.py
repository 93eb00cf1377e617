"""The conversation trie against plain Python."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from snaplake.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(conversations):
    """conversations: the turns (role, text) of each id."""
    members, ends = defaultdict(list), defaultdict(list)
    for i in sorted(conversations):
        path = tuple(conversations[i])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(i)
        ends[path].append(i)
    below = lambda path: [p for p in members if p[:len(path)] == path]
    children = lambda path: sum(p[:-1] == path for p in members if p)
    words = lambda path: (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
    return {(members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), children(p),
             sum(not children(q) for q in below(p)), sum(map(words, below(p))),
             sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p in members}


@pytest.mark.parametrize("shards", [1, 7, None])
def test_conversations_that_begin_alike(spark, shards):
    # The turns are made up for the test.
    random = np.random.default_rng(5)
    say = lambda: (["user", "assistant"][random.integers(2)], ["yes", "no it is", "why not so", ""][random.integers(4)])
    talks = {int(i): [say() for _ in range(random.integers(0, 6))] for i in random.choice(10_000, 150, replace=False)}
    talks |= {i: [("user", "the same words")] * 3 for i in range(20_000, 20_100)}  # one conversation many times
    turns = [(i, n, *turn) for i, talk in talks.items() for n, turn in enumerate(talk)]
    rows = build_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(i,) for i in talks], "conv_id long"),
                      shards=shards).collect()
    assert {tuple(r) for r in rows} == expected(talks)
    assert len(rows) == len(expected(talks))


def test_odd_turns(spark):
    turns = [(1, None, None, "a b"), (1, 0, "user", None), (2, 5, "", "a b"), (2, 6, "user", ""), (2, 6, "user", ""),
             (None, 0, "user", "lost"), (-3, 1, "user", "word " * 30_000)]
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA + ", words string, shard int")
    want = expected({1: [("", "a b"), ("user", "")], 2: [("", "a b"), ("user", ""), ("user", "")], -3: [("user", "word " * 30_000)]})
    assert {tuple(r) for r in build_trie(table).collect()} == want
    assert build_trie(table.limit(0)).collect() == []
