-- Daily counts of implausible supply changes per asset.
WITH s AS (
  SELECT DISTINCT id, ingestion_timestamp AS ts, source_file, supply,
         CASE WHEN NOT isnan(max_supply) THEN max_supply END AS max_supply
  FROM asset_history
  WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL AND supply IS NOT NULL AND NOT isnan(supply)
), o AS (SELECT *, coalesce(supply > max_supply, false) AS above FROM s),
p AS (
  SELECT *, lag(supply) OVER w AS supply_before, lag(above) OVER w AS above_before FROM o
  WINDOW w AS (PARTITION BY id ORDER BY ts, source_file NULLS FIRST, supply, max_supply NULLS FIRST)
)
SELECT id, CAST(timezone('UTC', ts) AS DATE) AS dt_referencia, count(*) AS n_snapshots,
       count(*) FILTER (supply < supply_before) AS n_supply_falls,
       count(*) FILTER (above AND NOT above_before) AS n_rises_above_max
FROM p GROUP BY ALL
