-- Rows and distinct assets per UTC day and market-cap band.
SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS dt_referencia,
       CASE WHEN isnan(market_cap_usd) THEN 'SMALL CAP' WHEN market_cap_usd >= 1e11 THEN 'MEGA CAP'
            WHEN market_cap_usd >= 1e10 THEN 'LARGE CAP' WHEN market_cap_usd >= 1e9 THEN 'MID CAP'
            ELSE 'SMALL CAP' END AS classificacao_market_cap,
       count(*) AS n_rows, count(DISTINCT id) AS n_assets
FROM asset_history GROUP BY 1, 2
