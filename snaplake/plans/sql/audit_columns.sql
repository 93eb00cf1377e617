-- Load time, its UTC date and the source label of every accepted bulk record.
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
SELECT response_id, pos, json_extract_string(rec, '$.id') AS id, fetched_at AS ingestion_timestamp,
       CAST(timezone('UTC', fetched_at) AS DATE) AS ingestion_date, 'assets_api' AS source
FROM recs WHERE request_key IS NULL
