-- Each distinct snapshot of both histories once, with how often either holds it.
SELECT id, rank, symbol, name, supply, max_supply, market_cap_usd, volume_usd24_hr, price_usd, change_percent24_hr,
       vwap24_hr, explorer, ingestion_timestamp, CAST(sum(a) AS BIGINT) AS n_per_asset, CAST(sum(b) AS BIGINT) AS n_bulk
FROM (
  SELECT id, rank, symbol, name, supply, max_supply, market_cap_usd, volume_usd24_hr, price_usd, change_percent24_hr,
         vwap24_hr, explorer, ingestion_timestamp, 1 AS a, 0 AS b FROM asset_history
  UNION ALL
  SELECT id, rank, symbol, name, supply, maxsupply, marketcapusd, volumeusd24hr, priceusd, changepercent24hr,
         vwap24hr, explorer, ingestion_timestamp, 0, 1 FROM bulk_history
) GROUP BY ALL
