"""SimHash near-duplicates and connected components against plain Python."""

import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from snaplake.llm import jobs, simhash
from snaplake.llm.components import connected_components


def expected_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    """Smallest node reachable from each, by search."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for node in sorted(nodes):
        stack = [node] if node not in found else []
        while stack:
            if (at := stack.pop()) not in found:
                found[at] = node
                stack.extend(near[at])
    return found


def expected_components(prints, distance=3):
    """prints: fingerprint of each id."""
    ids, values = list(prints), np.array(list(prints.values()), np.uint64)
    links = [(ids[i], ids[j]) for i in range(len(ids))
             for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= distance)]
    return components(ids, links)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_near_duplicates_of_a_table(spark, data_root, name):
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet").collect()
    prints = {d.doc_id: expected_fingerprint(d.text) for d in docs}
    want = expected_components(prints)
    rows = jobs.find_near_duplicates(spark, f"{data_root}/{name}").collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {
        (i, f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(rows) == len(docs)


@pytest.mark.parametrize("block", [4, 4096])
def test_dense_groups_hold_together(spark, block):
    random = np.random.default_rng(7)
    centres = random.integers(0, 2**63, 20, np.uint64)
    flips = np.left_shift(np.uint64(1), random.integers(0, 64, (600, 3)).astype(np.uint64))
    values = np.unique(centres[random.integers(0, 20, 600)] ^ np.bitwise_or.reduce(flips, axis=1))
    prints = {int(v): int(v) for v in values.view(np.int64)}
    want = expected_components({v: v % 2**64 for v in prints})
    rows = spark.createDataFrame([(v,) for v in prints], "fingerprint long")
    got = connected_components(simhash.link_fingerprints(rows, 3, block=block)).collect()
    found = {v: v for v in prints} | {r.node: r.component for r in got}
    assert found == want and len(set(want.values())) < len(want)


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"w{i % 977}" for i in range(70_000))  # more shingles than one piece holds
    rows = [(5, None, 1), (4, "", 1), (7, "One  two", 1), (6, "one two", 1), (None, "alone", 1), (8, long, 1), (8, long, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = simhash.find_near_duplicates(docs).collect()
    assert sorted(repr((r.doc_id, r.fingerprint % 2**64, r.component_id)) for r in got) == sorted(
        repr((i, expected_fingerprint(t), {5: 4, 7: 6}.get(i, i))) for i, t, _ in rows)
    assert simhash.find_near_duplicates(docs.where("false")).collect() == []


def test_long_chains_and_stars_become_components(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = components({n for link in links[:-1] for n in link}, links)
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
