-- Per-asset history rows per market-cap band.
SELECT CASE WHEN isnan(market_cap_usd) THEN 'SMALL CAP' WHEN market_cap_usd >= 1e11 THEN 'MEGA CAP'
            WHEN market_cap_usd >= 1e10 THEN 'LARGE CAP' WHEN market_cap_usd >= 1e9 THEN 'MID CAP'
            ELSE 'SMALL CAP' END AS classificacao_market_cap,
       count(*) AS n_rows
FROM asset_history GROUP BY 1
