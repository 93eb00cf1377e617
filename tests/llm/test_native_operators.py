"""Sharding, exact deduplication, decontamination and mixing against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snaplake.llm import decontamination, exact_dedup, jobs, mixing, sharding

DOCS = "doc_id long, text string, source string, shard string, n long, words string"
TABLES = ["sf0.001", "odd"]


def documents(spark, rows):
    """Small documents made up for the test, with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, s, "x", 7, "y") for i, t, s in rows], DOCS)


def collect_docs(spark, data_root, name, table="documents"):
    return spark.read.parquet(f"{data_root}/{name}/{table}.parquet").collect()


# ---------------------------------------------------------------- sharding

@pytest.mark.parametrize("name", TABLES)
def test_shards_hold_equal_counts_and_gapless_slots(spark, data_root, name):
    docs = collect_docs(spark, data_root, name)
    rows = jobs.shard_documents(spark, f"{data_root}/{name}").collect()
    text = lambda r: (r.text or "").encode()
    want = Counter((d.doc_id, len(text(d)) + 1, None if d.text is None else zlib.crc32(text(d))) for d in docs)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == want
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(8))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_documents_move_when_a_shard_is_added(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    before = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 8, load_factor=1.1).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 9, load_factor=1.1).collect()}
    assert max(Counter(after.values()).values()) <= 4000 * 1.1 / 9 + 1
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 4000 * 0.3  # 1/9 must move; plain hashing by remainder moves 8/9


def test_sharding_of_odd_rows(spark):
    rows = [(None, None, None), (1, "a", "s"), (1, "a", "s"), (2, "", None), (3, "é" * 5, "s")]
    got = sharding.assign_shards(documents(spark, rows), 3, virtual_nodes=1, cells=16).collect()
    assert sorted(Counter(r.shard for r in got).values()) == [1, 2, 2]
    assert sorted(r["size"] for r in got) == [1, 1, 2, 2, 11]
    assert sharding.assign_shards(documents(spark, []), 3).collect() == []
    few = sharding.assign_shards(documents(spark, rows[:1]), 20).collect()
    assert [(r.doc_id, r.slot) for r in few] == [(None, 0)]


# ---------------------------------------------------------------- exact copies

def expected_copies(docs):
    groups = defaultdict(list)
    for d in docs:
        groups[d.text or ""].append(-1 if d.doc_id is None else d.doc_id)
    return {text: (max(ids), len(ids)) for text, ids in groups.items()}


@pytest.mark.parametrize("name", TABLES)
def test_exact_copies(spark, data_root, name):
    docs = collect_docs(spark, data_root, name)
    groups = expected_copies(docs)
    want = Counter()
    for d in docs:
        keep, size = groups[d.text or ""]
        want[d.doc_id, keep, size, hashlib.sha256((d.text or "").encode()).hexdigest()] += 1
    rows = jobs.find_exact_copies(spark, f"{data_root}/{name}").collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_colliding_digests_are_told_apart_and_new_files_join_old_groups(spark, scratch):
    rows = [(1, "a", None), (2, "b", None), (3, "a", None), (4, None, None), (5, "", None), (None, "c", None), (6, "b", None)]
    weak = lambda text: F.lit("same")
    documents(spark, rows[:4]).coalesce(1).write.parquet(f"{scratch}/docs")
    again = {"checkpoint": f"{scratch}/state", "digest": weak}
    exact_dedup.deduplicate(spark, f"{scratch}/docs", **again)
    documents(spark, rows[4:]).coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept)
           for r in exact_dedup.deduplicate(spark, f"{scratch}/docs", **again).collect()}
    assert got == {1: (3, 2, False), 3: (3, 2, True), 2: (6, 2, False), 6: (6, 2, True), 4: (5, 2, False),
                   5: (5, 2, True), None: (None, 1, True)}


def test_no_documents_to_deduplicate(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/docs")
    assert exact_dedup.deduplicate(spark, f"{scratch}/docs").collect() == []


# ---------------------------------------------------------------- benchmark leaks

def leak_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_leaks(text, windows):
    words = leak_words(text)
    hit, items = set(), set()
    for size in {len(w) for w in windows}:
        for i in range(len(words) - size + 1):
            found = windows.get(tuple(words[i:i + size]))
            if found is not None:
                hit.update(range(i, i + size))
                items |= found
    return len(words), len(hit), sorted(items)


def item_windows(items, window=10):
    windows = defaultdict(set)
    for item_id, text in items:
        words = leak_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1) if words else []:
            windows[tuple(words[i:i + size])].update([] if item_id is None else [str(item_id)])
    return windows


@pytest.mark.parametrize("name", TABLES + ["sf0.01"])
def test_benchmark_leaks(spark, data_root, name):
    windows = item_windows([(b.item_id, b.text) for b in collect_docs(spark, data_root, name, "benchmark")])
    want = {}
    for d in collect_docs(spark, data_root, name):
        n, hit, items = expected_leaks(d.text, windows)
        want[d.doc_id, d.text] = (n, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0)
    rows = jobs.find_benchmark_leaks(spark, f"{data_root}/{name}").collect()
    assert sorted(map(repr, [(r.doc_id, *r[1:]) for r in rows])) == sorted(
        repr((i, *w)) for (i, _), w in want.items())


def test_leaks_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ANCHOR_BYTES", 200)  # several passes
    items = [(1, "one two three four"), (2, "Two, THREE!"), (2, "two three"), (None, "nine"), (4, None), (5, "..."),
             (6, "a a a a a"), (7, "É b c d e f")]
    docs = [(1, "zero one two three four five", "s"), (2, "ONE\ntwo-three", None), (3, None, None), (4, "", None),
            (5, "nine nine", None), (6, "a a a a a a b", None), (7, "é b c d É b c d", None), (7, "other text", None),
            (None, "x " * 5000 + "two three", None), (8, "two", None), (8, "two", None)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.find_contamination(documents(spark, docs), benchmark, window=4).collect()
    windows = item_windows(items, 4)
    want = {(i, t): expected_leaks(t, windows) for i, t, _ in docs}
    assert sorted(repr((r.doc_id, r.n_words, r.n_hit, r.item_ids)) for r in got) == sorted(
        repr((i, *w)) for (i, _), w in want.items())
    none = decontamination.find_contamination(documents(spark, docs[:2]), benchmark.where("false")).collect()
    assert [(r.n_hit, r.item_ids) for r in none] == [(0, []), (0, [])]
    assert decontamination.find_contamination(documents(spark, []), benchmark).collect() == []


# ---------------------------------------------------------------- mixing

def expected_targets(sizes, weights, share=1.5, limit=2.0):
    """Resharing the excess over and over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(limit * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: limit * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in full and target[s] > limit * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("name", TABLES)
def test_mix_meets_the_targets(spark, data_root, name):
    docs = collect_docs(spark, data_root, name)
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, largest = Counter(), Counter()
    for d in docs:
        sizes[d.source] += count(d.text)
        largest[d.source] = max(largest[d.source], count(d.text))
    targets = expected_targets(sizes, [3, 1, 2])
    rows = jobs.mix_documents(spark, f"{data_root}/{name}").collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((d.doc_id, count(d.text)) for d in docs)
    source = {d.doc_id: d.source for d in docs}
    taken = Counter()
    for r in rows:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(targets[s])
        assert r.taken <= 2 * r["size"]
        taken[s] += r.taken
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= largest[s] / 2 + 1
    placed = [r.position for r in rows if r.position is not None]
    assert placed == sorted(placed) and 0 <= placed[0] and placed[-1] <= 1


def test_positions_follow_the_schedules(spark):
    docs = documents(spark, [(i, "w " * 10, "ab"[i % 2]) for i in range(2000)])
    rows = mixing.mix_sources(docs, [mixing.Schedule(0, 2), mixing.Schedule(2, 0)], share=1.0).collect()
    early = Counter(r.doc_id % 2 for r in rows for p in r.positions if p < 0.5)
    assert early[0] / 1000 == pytest.approx(0.25, abs=0.01) and early[1] / 1000 == pytest.approx(0.75, abs=0.01)


def test_mix_of_odd_rows(spark):
    rows = [(1, None, None), (2, "", "a"), (3, "one two", None), (3, "one two", None), (None, "x", "b")]
    got = mixing.mix_sources(documents(spark, rows), jobs.CURRICULUM).collect()
    assert len(got) == 5 and all(r.taken <= 2 * r["size"] for r in got)
    assert mixing.mix_sources(documents(spark, []), jobs.CURRICULUM).collect() == []
    assert all(r.taken == 0 for r in mixing.mix_sources(documents(spark, rows[:2]), jobs.CURRICULUM).collect())
