-- Stretches of polls without any price change.
WITH s AS (
  SELECT DISTINCT ON (id, ingestion_timestamp) id, ingestion_timestamp, price_usd FROM asset_polls
  WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)
), p AS (
  SELECT *, lag(price_usd) OVER (PARTITION BY id ORDER BY ingestion_timestamp) AS price_before FROM s
), r AS (
  SELECT *, sum(CASE WHEN price_usd IS DISTINCT FROM price_before THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY ingestion_timestamp) AS run FROM p
)
SELECT id, min(ingestion_timestamp) AS first_ts, max(ingestion_timestamp) AS last_ts, any_value(price_usd) AS price_usd,
       count(*) AS n_snapshots, (epoch_us(max(ingestion_timestamp)) - epoch_us(min(ingestion_timestamp))) / 1e6 AS span_seconds
FROM r GROUP BY id, run HAVING count(*) > 1
