-- Each snapshot's reported 24-hour change against the change from the asset's latest positive price 24 hours earlier.
WITH probes AS (
  SELECT id, ingestion_timestamp, source_file, price_usd, change_percent24_hr,
         ingestion_timestamp - INTERVAL 24 HOURS AS target
  FROM asset_history
  WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL AND price_usd IS NOT NULL AND NOT isnan(price_usd)
), refs AS (
  SELECT id, ingestion_timestamp AS ref_ts,
         max({'sf': source_file, 'p': price_usd}) AS best
  FROM asset_history
  WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL AND price_usd IS NOT NULL
    AND NOT isnan(price_usd) AND price_usd > 0
  GROUP BY id, ingestion_timestamp
), matched AS (
  SELECT p.*, r.ref_ts, r.best.p AS ref_price
  FROM probes p ASOF JOIN refs r ON p.id = r.id AND p.target >= r.ref_ts
)
SELECT id AS cod_id, ingestion_timestamp AS dt_hr_ingestao, source_file AS arquivo_ref, price_usd AS preco_usd,
       ref_ts AS ref_dt_hr_ingestao, ref_price AS ref_preco_usd,
       (price_usd / ref_price - 1.0) * 100.0 AS computed_change_pct,
       change_percent24_hr AS percent_mudanca_24hrs,
       change_percent24_hr - (price_usd / ref_price - 1.0) * 100.0 AS diff_pct,
       coalesce(abs(change_percent24_hr - (price_usd / ref_price - 1.0) * 100.0) <= 1.0, FALSE) AS consistent
FROM matched
