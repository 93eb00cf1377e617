"""Bucketed as-of lookup against a brute-force search on built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from snaplake.operators.asof import asof_latest

BASE = dt.datetime(2026, 3, 1)


def _rows(seed):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]  # one key holds most rows
    refs, probes = [], []
    for i in range(400):
        k = rng.choice(keys)
        t = BASE + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        refs.append((k, t, f"f{rng.randrange(3)}", float(i)))
    for i in range(300):
        k = rng.choice(keys + ["lonely"])
        t = BASE + dt.timedelta(minutes=rng.randrange(-600, 60 * 24 * 6))
        probes.append((i, k, t))
    probes.append((1000, "hot", refs[0][1]))  # exactly at a reference time
    return refs, probes


def _brute(refs, probes, lag):
    out = {}
    for pid, k, t in probes:
        target = t - lag
        cands = [r for r in refs if r[0] == k and k is not None and r[1] <= target]
        out[pid] = max(cands, key=lambda r: (r[1], r[2], r[3])) if cands else None
    return out


@pytest.mark.parametrize("seed,bucket_minutes", [(1, 60), (2, 7), (3, 60 * 24 * 10)])
def test_asof_matches_brute_force(spark, seed, bucket_minutes):
    refs, probes = _rows(seed)
    lag = dt.timedelta(hours=2)
    r = spark.createDataFrame(refs, "k string, ts timestamp, sf string, v double")
    p = spark.createDataFrame(probes, "pid int, k string, pt timestamp")
    got = asof_latest(p, r, key="k", probe_time_us=F.unix_micros("pt") - F.lit(7_200_000_000),
                      ref_time="ts", ref_order=["sf"], ref_values=["v"],
                      bucket_us=bucket_minutes * 60_000_000).collect()
    want = _brute(refs, probes, lag)
    assert len(got) == len(probes)
    for row in got:
        w = want[row.pid]
        if w is None:
            assert row.ref is None, row
        else:
            assert (row.ref.ts, row.ref.sf, row.ref.v) == (w[1], w[2], w[3]), row
