-- The seven measures of every accepted per-asset record parsed leniently as doubles.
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
recs AS (
  SELECT response_id, run_id, request_key, fetched_at,
         CAST(generate_subscripts(json_extract(jb, '$.data[*]'), 1) - 1 AS INTEGER) AS pos,
         unnest(json_extract(jb, '$.data[*]')) AS rec
  FROM c WHERE reason = 'ok'
)
SELECT response_id, pos,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.supply'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.supply'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS supply,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.maxSupply'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.maxSupply'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS max_supply,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.marketCapUsd'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.marketCapUsd'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS market_cap_usd,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.volumeUsd24Hr'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.volumeUsd24Hr'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume_usd24_hr,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.priceUsd'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.priceUsd'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price_usd,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.changePercent24Hr'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.changePercent24Hr'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS change_percent24_hr,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.vwap24Hr'), '^\s+|\s+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)')
            THEN TRY_CAST(regexp_replace(json_extract_string(rec, '$.vwap24Hr'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS vwap24_hr
FROM recs WHERE request_key IS NOT NULL
