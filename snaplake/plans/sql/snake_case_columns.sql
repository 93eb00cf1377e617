-- Record field names with their snake_case names and collisions.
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
),
names AS (SELECT DISTINCT unnest(json_keys(rec)) AS source_name FROM recs),
mapped AS (
  SELECT source_name,
         trim(lower(regexp_replace(regexp_replace(regexp_replace(source_name,
              '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1_\2', 'g'),
              '[^a-zA-Z0-9]+', '_', 'g')), '_') AS snake_name
  FROM names
)
SELECT source_name, snake_name, count(*) OVER (PARTITION BY snake_name) > 1 AS collides FROM mapped
