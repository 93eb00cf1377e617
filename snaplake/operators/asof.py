"""As-of lookup: for each probe row, the latest reference row of the same key
at or before the probe's target time.

Spark has no as-of join, so it is built from a union and a window.  A plain
window over each key would put a hot key (a third of all rows) in one task,
so time is cut into buckets and the window runs per (key, bucket):

1. references are reduced to their last row per (key, bucket) by partial
   aggregation (a small table: keys x buckets);
2. a window over that small table gives each probe bucket the last reference
   of any earlier bucket (the carry);
3. per (key, bucket), probes, the bucket's references and one seed row holding
   the carry are ordered by time, and a running ``max`` over structs led by
   the reference time picks the latest reference at or before each probe.

The result is exact for any bucket width; the width only bounds how many rows
one task sorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KIND_SEED, _KIND_REF, _KIND_PROBE = 0, 1, 2


def asof_latest(
    probes: DataFrame,
    refs: DataFrame,
    *,
    key: str,
    probe_time_us: Column,
    ref_time: str,
    ref_order: Sequence[str],
    ref_values: Sequence[str],
    bucket_us: int,
    out: str = "ref",
) -> DataFrame:
    """``probes`` with a struct column ``out`` holding the chosen reference
    (fields: ``ref_time``, ``ref_order``..., ``ref_values``...), NULL when no
    reference lies at or before the probe's target time.

    ``probe_time_us`` is the target time in microseconds since the epoch;
    among references at the same time the greatest ``ref_order`` wins.  As in
    a join, a NULL key matches nothing.
    """
    if bucket_us <= 0:
        raise ValueError("bucket width must be positive")
    width = F.lit(bucket_us)
    ref_fields = [ref_time, *ref_order, *ref_values]
    ref_struct = F.struct(*[F.col(c) for c in ref_fields])
    ref_type = refs.select(ref_struct.alias("r")).schema["r"].dataType

    r = refs.filter(F.col(key).isNotNull()).select(  # a NULL key matches nothing
        F.col(key).alias("__k"),
        F.unix_micros(ref_time).alias("__t"),
        ref_struct.alias("__r"),
    ).withColumn("__b", F.floor(F.col("__t") / width))
    p = probes.withColumn("__k", F.col(key)).withColumn("__t", probe_time_us) \
        .withColumn("__b", F.floor(F.col("__t") / width))

    # 1-2: last reference per (key, bucket), then the carry into each probe bucket.
    last_per_bucket = r.groupBy("__k", "__b").agg(F.max("__r").alias("__last"))
    probe_buckets = p.select("__k", "__b").distinct()
    by_bucket = last_per_bucket.select("__k", "__b", "__last", F.lit(1).alias("__probe")).unionByName(
        probe_buckets.select("__k", "__b", F.lit(None).cast(ref_type).alias("__last"), F.lit(0).alias("__probe")))
    earlier = Window.partitionBy("__k").orderBy("__b", "__probe").rowsBetween(Window.unboundedPreceding, -1)
    carry = (by_bucket.withColumn("__carry", F.max("__last").over(earlier))
             .filter(F.col("__probe") == 0).select("__k", "__b", "__carry"))

    # 3: one ordered pass per (key, bucket) over seed, references and probes.
    probe_cols = [c for c in probes.columns]
    nulls_probe = [F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols]
    seeds = carry.filter(F.col("__carry").isNotNull()).select(
        *nulls_probe, "__k", "__b", F.lit(None).cast("long").alias("__t"),
        F.col("__carry").alias("__r"), F.lit(_KIND_SEED).alias("__kind"))
    ref_rows = r.select(*nulls_probe, "__k", "__b", "__t", "__r", F.lit(_KIND_REF).alias("__kind"))
    probe_rows = p.select(*[F.col(c) for c in probe_cols], "__k", "__b", "__t",
                          F.lit(None).cast(ref_type).alias("__r"), F.lit(_KIND_PROBE).alias("__kind"))
    running = Window.partitionBy("__k", "__b").orderBy(
        F.col("__t").asc_nulls_first(), "__kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        seeds.unionByName(ref_rows).unionByName(probe_rows)
        .withColumn(out, F.max("__r").over(running))
        .filter(F.col("__kind") == _KIND_PROBE)
        .select(*probe_cols, out)
    )
