-- Per fetch run: keys requested, responses landed, accepted, rejected and records carried.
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
per_run AS (
  SELECT run_id, count(*) AS n_responses,
         count(*) FILTER (WHERE reason = 'ok') AS n_ok,
         count(*) FILTER (WHERE reason <> 'ok') AS n_rejected,
         coalesce(sum(CASE WHEN reason = 'ok' THEN json_array_length(jb, '$.data') END), 0) AS n_records
  FROM c GROUP BY run_id
)
SELECT f.run_id, f.profile,
       CAST(CASE WHEN f.profile = 'per_asset'
                 THEN len(list_filter(list_transform(string_split(f.asset_ids, ','), lambda x: trim(x)), lambda x: x <> ''))
                 ELSE 1 END AS BIGINT) AS n_keys,
       CAST(coalesce(p.n_responses, 0) AS BIGINT) AS n_responses,
       CAST(coalesce(p.n_ok, 0) AS BIGINT) AS n_ok,
       CAST(coalesce(p.n_rejected, 0) AS BIGINT) AS n_rejected,
       CAST(coalesce(p.n_records, 0) AS BIGINT) AS n_records
FROM fetch_runs f LEFT JOIN per_run p USING (run_id)
