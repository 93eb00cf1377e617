-- The per-asset history as stored, every row kept.
SELECT id, rank, symbol, name, supply, max_supply, market_cap_usd, volume_usd24_hr, price_usd,
       change_percent24_hr, vwap24_hr, explorer, asset_id_param, source_file, ingestion_timestamp
FROM asset_history
