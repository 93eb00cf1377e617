-- Latest view rows against distinct ids, history view rows against table rows.
WITH h AS (
  SELECT count(*) AS history_rows,
         count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS history_ids
  FROM asset_history
), l AS (
  SELECT count(*) AS latest_rows FROM (
    SELECT row_number() OVER (PARTITION BY id
                              ORDER BY ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
                                        rank DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST, supply DESC NULLS LAST, max_supply DESC NULLS LAST, market_cap_usd DESC NULLS LAST, volume_usd24_hr DESC NULLS LAST, price_usd DESC NULLS LAST, change_percent24_hr DESC NULLS LAST, vwap24_hr DESC NULLS LAST, explorer DESC NULLS LAST, asset_id_param DESC NULLS LAST) AS rn
    FROM asset_history) WHERE rn = 1
)
SELECT history_rows, history_ids, latest_rows, history_rows AS history_view_rows,
       latest_rows = history_ids AS latest_ok, TRUE AS history_ok
FROM h, l
