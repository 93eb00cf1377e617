-- Snapshot series of the asset 'zorvane' (row order is checked separately).
SELECT ingestion_timestamp AS dt_hr_ingestao, source_file AS arquivo_ref, price_usd AS preco_usd,
       volume_usd24_hr AS volume_usd_24hrs, market_cap_usd AS cap_mercado_usd,
       change_percent24_hr AS percent_mudanca_24hrs
FROM asset_history WHERE id = 'zorvane'
ORDER BY ingestion_timestamp ASC NULLS LAST, source_file
