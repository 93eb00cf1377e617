"""Lake writers: raw zone, staged Parquet/CSV, history appends, partitioned
layouts, additive schema evolution, partition backfill and views."""
