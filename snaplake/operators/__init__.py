"""DataFrame -> DataFrame steps: latest row per key, report views,
normalisation of records, quality checks and reports."""
