"""snaplake: market-snapshot ingestion and reporting on Apache Spark.

The package turns landed REST API responses about crypto-asset market snapshots
into typed history tables, keeps those tables in a partitioned lake, and serves
latest-state and history views plus data-quality checks.  Everything is a
DataFrame transformation, so Catalyst plans the work and it scales with the
cluster.

Layout:

* ``functions``  -- Column -> Column building blocks (number parsing, classes,
  UTC dates, JSON helpers, column-name rules).
* ``sources``    -- readers: tables, landed responses, request tables, staged
  CSV lines, executor-side HTTP fetch.
* ``operators``  -- DataFrame -> DataFrame steps: latest row per key, views,
  normalisation, quality checks and reports.
* ``sinks``      -- lake writers: raw zone, Parquet/CSV staging, history
  appends, partitioned layouts, schema evolution, views.
* ``plans``      -- whole jobs of ``(spark, tables_dir)`` that read the tables
  and return a DataFrame.
* ``streaming``  -- Structured Streaming versions of the ingest and state jobs.
"""

__version__ = "0.1.0"
