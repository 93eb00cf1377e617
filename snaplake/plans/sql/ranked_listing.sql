-- Latest rows with nine key columns (row order is checked separately).
SELECT asset_id_param, symbol, name, rank, price_usd, market_cap_usd, volume_usd24_hr,
       change_percent24_hr, ingestion_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
                                        asset_id_param DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST, rank DESC NULLS LAST, price_usd DESC NULLS LAST, market_cap_usd DESC NULLS LAST, volume_usd24_hr DESC NULLS LAST, change_percent24_hr DESC NULLS LAST) AS rn
  FROM asset_history
) WHERE rn = 1
ORDER BY rank ASC NULLS FIRST, asset_id_param
