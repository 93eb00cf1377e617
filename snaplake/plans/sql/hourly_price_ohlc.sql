-- Hourly open, high, low and close price per asset and UTC hour.
WITH s AS (
  SELECT id, ingestion_timestamp, source_file, price_usd,
         CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS dt_referencia,
         CAST(hour(timezone('UTC', ingestion_timestamp)) AS INTEGER) AS reference_hour
  FROM asset_history
  WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL AND price_usd IS NOT NULL AND NOT isnan(price_usd)
)
SELECT id AS cod_id, dt_referencia, reference_hour,
       min({'ts': ingestion_timestamp, 'sf': source_file, 'v': price_usd}).v AS open_price,
       max(price_usd) AS high_price, min(price_usd) AS low_price,
       max({'ts': ingestion_timestamp, 'sf': source_file, 'v': price_usd}).v AS close_price,
       count(*) AS n_snapshots
FROM s GROUP BY id, dt_referencia, reference_hour
