-- Daily market by price direction and market-cap band, with subtotals.
WITH ranked AS (
  SELECT *, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS dt,
         row_number() OVER (PARTITION BY id, CAST(timezone('UTC', ingestion_timestamp) AS DATE)
                            ORDER BY ingestion_timestamp DESC, source_file DESC NULLS LAST, market_cap_usd DESC NULLS LAST,
                                     volume_usd24_hr DESC NULLS LAST, change_percent24_hr DESC NULLS LAST) AS place
  FROM asset_history WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL
), states AS (
  SELECT dt,
         CASE WHEN isnan(change_percent24_hr) THEN 'STABLE' WHEN change_percent24_hr > 0 THEN 'UP'
              WHEN change_percent24_hr < 0 THEN 'DOWN' ELSE 'STABLE' END AS status,
         CASE WHEN isnan(market_cap_usd) THEN 'SMALL CAP' WHEN market_cap_usd >= 1e11 THEN 'MEGA CAP'
              WHEN market_cap_usd >= 1e10 THEN 'LARGE CAP' WHEN market_cap_usd >= 1e9 THEN 'MID CAP'
              ELSE 'SMALL CAP' END AS band,
         CASE WHEN isfinite(market_cap_usd) THEN market_cap_usd ELSE 0 END AS cap,
         CASE WHEN isfinite(volume_usd24_hr) THEN volume_usd24_hr ELSE 0 END AS volume
  FROM ranked WHERE place = 1
)
SELECT dt AS dt_referencia, coalesce(status, 'ALL') AS status_preco, coalesce(band, 'ALL') AS classificacao_market_cap,
       count(*) AS n_assets, sum(cap) AS cap_mercado_usd, sum(volume) AS volume_usd_24hrs
FROM states GROUP BY GROUPING SETS ((dt, status, band), (dt, status), (dt, band), (dt))
