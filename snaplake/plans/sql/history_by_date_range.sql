-- Bulk history view rows loaded from 2026-03-01 to 2026-03-31.
SELECT id AS cod_id, rank AS ranking, symbol AS cod_symbol, name AS nome_crypto, supply AS suprimento,
       maxsupply AS max_suprimento, marketcapusd AS cap_mercado_usd, volumeusd24hr AS volume_usd_24hrs,
       priceusd AS preco_usd, changepercent24hr AS percent_mudanca_24hrs, vwap24hr AS maior_alta_24hrs,
       explorer AS endereco_eletronico, source AS arquivo_ref, ingestion_timestamp AS dt_hr_ingestao,
       CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS dt_referencia,
       CASE WHEN isnan(changepercent24hr) THEN 'STABLE' WHEN changepercent24hr > 0 THEN 'UP'
            WHEN changepercent24hr < 0 THEN 'DOWN' ELSE 'STABLE' END AS status_preco,
       CASE WHEN isnan(marketcapusd) THEN 'SMALL CAP' WHEN marketcapusd >= 1e11 THEN 'MEGA CAP'
            WHEN marketcapusd >= 1e10 THEN 'LARGE CAP' WHEN marketcapusd >= 1e9 THEN 'MID CAP'
            ELSE 'SMALL CAP' END AS classificacao_market_cap
FROM bulk_history
WHERE ingestion_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
