-- Bulk history with the days covered by accepted bulk responses rebuilt from them;
-- other days keep their stored rows.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM r),
c AS (
  SELECT *,
         CASE WHEN status IS NULL THEN 'transport_error'
              WHEN status <> 200 THEN 'http_error'
              WHEN jb IS NULL OR json_type(jb) <> 'OBJECT' THEN 'malformed'
              WHEN len(json_keys(jb)) = 0 THEN 'empty_body'
              WHEN coalesce(json_type(jb, '$.data'), '') <> 'ARRAY' OR json_array_length(jb, '$.data') = 0
                THEN 'no_records'
              ELSE 'ok' END AS reason
  FROM j
),
failed AS (SELECT DISTINCT run_id FROM c WHERE request_key IS NULL AND reason <> 'ok'),
recs AS (
  SELECT response_id, run_id, request_key, fetched_at,
         CAST(generate_subscripts(json_extract(jb, '$.data[*]'), 1) - 1 AS INTEGER) AS pos,
         unnest(json_extract(jb, '$.data[*]')) AS rec
  FROM c WHERE reason = 'ok'
),
bulk AS (SELECT * FROM recs WHERE request_key IS NULL AND run_id NOT IN (SELECT run_id FROM failed WHERE run_id IS NOT NULL)),
rebuilt AS (
SELECT json_extract_string(rec, '$.id') AS id,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.rank'), '^\s+|\s+$', '', 'g'), '[+-]?\d+')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.rank'), '^\s+|\s+$', '', 'g') AS BIGINT)
            WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.rank'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
             AND TRY_CAST(regexp_replace(json_extract_string(rec, '$.rank'), '^\s+|\s+$', '', 'g') AS DOUBLE)
                 = floor(TRY_CAST(regexp_replace(json_extract_string(rec, '$.rank'), '^\s+|\s+$', '', 'g') AS DOUBLE))
             AND abs(TRY_CAST(regexp_replace(json_extract_string(rec, '$.rank'), '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18
            THEN CAST(TRY_CAST(regexp_replace(json_extract_string(rec, '$.rank'), '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT)
       END AS rank,
       json_extract_string(rec, '$.symbol') AS symbol,
       json_extract_string(rec, '$.name') AS name,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.supply'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.supply'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS supply,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.maxSupply'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.maxSupply'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS maxsupply,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.marketCapUsd'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.marketCapUsd'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS marketcapusd,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.volumeUsd24Hr'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.volumeUsd24Hr'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volumeusd24hr,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.priceUsd'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.priceUsd'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS priceusd,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.changePercent24Hr'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.changePercent24Hr'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS changepercent24hr,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.vwap24Hr'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.vwap24Hr'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS vwap24hr,
       json_extract_string(rec, '$.explorer') AS explorer,
       fetched_at AS ingestion_timestamp,
       CAST(timezone('UTC', fetched_at) AS DATE) AS ingestion_date,
       'assets_api' AS source
FROM bulk

)
SELECT * FROM rebuilt
UNION ALL
SELECT id, rank, symbol, name, supply, maxsupply, marketcapusd, volumeusd24hr, priceusd,
       changepercent24hr, vwap24hr, explorer, ingestion_timestamp, ingestion_date, source
FROM bulk_history WHERE ingestion_date NOT IN (SELECT DISTINCT ingestion_date FROM rebuilt)
