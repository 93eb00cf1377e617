"""Settings for stateful queries with timers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_with_timers(spark: SparkSession) -> Iterator[None]:
    """Queries that start inside keep their state on disk, which timers need.  A query keeps the settings it starts with."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def due_ms(micros: int) -> int:
    """The first whole millisecond after a time; timers and watermarks know no finer times."""
    return micros // 1000 + 1
