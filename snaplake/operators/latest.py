"""Latest row per key.

The kept row has the greatest ordering value, a NULL losing to any value; the
next ordering columns break ties.  Expressed as ``row_number() = 1`` over a
window, which Spark plans as a partial top-1 (``WindowGroupLimit``) before the
shuffle and a final one after it.  A hot key therefore ships at most one row per
map partition, never all its rows, and row order in the input does not matter:
an old row that arrives late cannot displace a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PER_ASSET_ORDER = ("ingestion_timestamp", "source_file")
BULK_ORDER = ("ingestion_timestamp",)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str] = "id",
    order: Sequence[str] = PER_ASSET_ORDER,
) -> DataFrame:
    """One whole row per distinct key (NULL keys form one group).

    Rows tied on every ``order`` column are told apart by the remaining
    columns in table order (greatest first), so the kept row never depends on
    partitioning; rows tied on all columns are identical."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in [*order, *rest]])
    rn = "__latest_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def latest_assets(history: DataFrame) -> DataFrame:
    """Latest per-asset history row per id: newest ingestion time, then the
    greatest source file."""
    return latest_per_key(history, "id", PER_ASSET_ORDER)


def latest_bulk(history: DataFrame) -> DataFrame:
    """Latest bulk history row per id: rows tied on ingestion time come from one
    load or its repeat."""
    return latest_per_key(history, "id", BULK_ORDER)
