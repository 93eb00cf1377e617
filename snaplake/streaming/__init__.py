"""Structured Streaming jobs: incremental ingestion of the raw zone and
continuously maintained state over history tables.  Every job keeps a
checkpoint, so a stopped job restarts where it left off without loading
anything twice."""
