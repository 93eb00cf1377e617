-- Latest state per id in the per-asset and bulk histories, for ids in both.
WITH a AS (
  SELECT id, ingestion_timestamp AS a_ts, price_usd AS a_price FROM (
    SELECT *, row_number() OVER (PARTITION BY id
                                 ORDER BY ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
                                        price_usd DESC NULLS LAST) AS rn
    FROM asset_history WHERE id IS NOT NULL) WHERE rn = 1
), b AS (
  SELECT id, ingestion_timestamp AS b_ts, priceusd AS b_price FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST,
                                        priceusd DESC NULLS LAST) AS rn
    FROM bulk_history WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT id, a_ts, b_ts, a_price, b_price,
       CASE WHEN a_ts IS NULL AND b_ts IS NULL THEN 'same'
            WHEN b_ts IS NULL OR a_ts > b_ts THEN 'per_asset'
            WHEN a_ts IS NULL OR a_ts < b_ts THEN 'bulk'
            ELSE 'same' END AS newer
FROM a JOIN b USING (id)
