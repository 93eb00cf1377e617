-- The bulk history as stored, every row kept.
SELECT id, rank, symbol, name, supply, maxsupply, marketcapusd, volumeusd24hr, priceusd,
       changepercent24hr, vwap24hr, explorer, ingestion_timestamp, ingestion_date, source
FROM bulk_history
