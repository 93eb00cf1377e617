-- Each asset's share of the day's total market cap, from its last positive-cap snapshot of the UTC day.
WITH last AS (
  SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS dt_referencia, id AS cod_id,
         max({'ts': ingestion_timestamp, 'sf': source_file, 'v': market_cap_usd}).v AS cap
  FROM asset_history
  WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL AND market_cap_usd IS NOT NULL
    AND NOT isnan(market_cap_usd) AND market_cap_usd > 0
  GROUP BY 1, 2
)
SELECT dt_referencia, cod_id, cap AS cap_mercado_usd, cap / sum(cap) OVER (PARTITION BY dt_referencia) AS market_share
FROM last
