-- Runs with at least one rejected response.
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
)
SELECT run_id, count(*) AS n_responses, count(*) FILTER (WHERE reason <> 'ok') AS n_rejected
FROM c GROUP BY run_id HAVING count(*) FILTER (WHERE reason <> 'ok') > 0
