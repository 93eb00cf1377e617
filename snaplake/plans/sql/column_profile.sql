-- Type, row count and non-NULL count of every per-asset history column.
SELECT column_name, data_type, (SELECT count(*) FROM asset_history) AS row_count, non_null_count
FROM (
  SELECT 'id' AS column_name, 'string' AS data_type, count(id) AS non_null_count FROM asset_history
  UNION ALL SELECT 'rank', 'bigint', count(rank) FROM asset_history
  UNION ALL SELECT 'symbol', 'string', count(symbol) FROM asset_history
  UNION ALL SELECT 'name', 'string', count(name) FROM asset_history
  UNION ALL SELECT 'supply', 'double', count(supply) FROM asset_history
  UNION ALL SELECT 'max_supply', 'double', count(max_supply) FROM asset_history
  UNION ALL SELECT 'market_cap_usd', 'double', count(market_cap_usd) FROM asset_history
  UNION ALL SELECT 'volume_usd24_hr', 'double', count(volume_usd24_hr) FROM asset_history
  UNION ALL SELECT 'price_usd', 'double', count(price_usd) FROM asset_history
  UNION ALL SELECT 'change_percent24_hr', 'double', count(change_percent24_hr) FROM asset_history
  UNION ALL SELECT 'vwap24_hr', 'double', count(vwap24_hr) FROM asset_history
  UNION ALL SELECT 'explorer', 'string', count(explorer) FROM asset_history
  UNION ALL SELECT 'asset_id_param', 'string', count(asset_id_param) FROM asset_history
  UNION ALL SELECT 'source_file', 'string', count(source_file) FROM asset_history
  UNION ALL SELECT 'ingestion_timestamp', 'timestamp', count(ingestion_timestamp) FROM asset_history
)
