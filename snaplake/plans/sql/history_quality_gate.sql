-- Per-asset history rows that break a rule, with the names of all rules they break.
SELECT * FROM (
  SELECT id, asset_id_param, source_file, ingestion_timestamp, concat_ws(',',
    CASE WHEN id IS NULL THEN 'no_id' END,
    CASE WHEN ingestion_timestamp IS NULL THEN 'no_timestamp' END,
    CASE WHEN price_usd IS NULL THEN 'no_price' END,
    CASE WHEN symbol IS NULL THEN 'no_symbol' END,
    CASE WHEN price_usd <= 0 THEN 'price_not_positive' END,
    CASE WHEN market_cap_usd < 0 THEN 'negative_market_cap' END,
    CASE WHEN volume_usd24_hr < 0 THEN 'negative_volume' END,
    CASE WHEN supply < 0 THEN 'negative_supply' END,
    CASE WHEN supply > max_supply AND NOT isnan(supply) THEN 'supply_over_max' END,
    CASE WHEN rank < 1 THEN 'rank_below_one' END) AS reasons
  FROM asset_history
) WHERE reasons <> ''
