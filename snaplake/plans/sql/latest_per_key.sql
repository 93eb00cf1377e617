-- Newest per-asset history row per id (NULL ids one group); ties to the greatest source_file.
SELECT id, rank, symbol, name, supply, max_supply, market_cap_usd, volume_usd24_hr, price_usd,
       change_percent24_hr, vwap24_hr, explorer, asset_id_param, source_file, ingestion_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
                                        rank DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST, supply DESC NULLS LAST, max_supply DESC NULLS LAST, market_cap_usd DESC NULLS LAST, volume_usd24_hr DESC NULLS LAST, price_usd DESC NULLS LAST, change_percent24_hr DESC NULLS LAST, vwap24_hr DESC NULLS LAST, explorer DESC NULLS LAST, asset_id_param DESC NULLS LAST) AS rn
  FROM asset_history
) WHERE rn = 1
