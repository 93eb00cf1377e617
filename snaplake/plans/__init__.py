"""Whole jobs.  Each job takes a SparkSession and the folder holding the
tables (``<dir>/<name>.parquet``), reads what it needs and returns a DataFrame.
Jobs that write take an optional output folder; by default they write under
the session's shared folder (``spark.checkpoint.dir``)."""
