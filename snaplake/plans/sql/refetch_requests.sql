-- Configured requests without an accepted response, and per-asset runs without keys.
WITH k AS (
  SELECT run_id, profile, list_distinct(list_filter(list_transform(string_split(asset_ids, ','), lambda x: trim(x)),
                                                    lambda x: x <> '')) AS keys
  FROM fetch_runs
), q AS (
  SELECT run_id, profile, unnest(keys) AS request_key, false AS no_keys FROM k WHERE profile = 'per_asset'
  UNION ALL
  SELECT run_id, profile, NULL, profile = 'per_asset' FROM k WHERE profile <> 'per_asset' OR len(keys) = 0
), a AS (
  SELECT run_id, request_key, count(DISTINCT response_id) AS n,
         bool_or(coalesce(status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                 AND json_array_length(CASE WHEN json_valid(body) THEN body END, '$.data') > 0, false)) AS accepted
  FROM api_responses GROUP BY run_id, request_key
)
SELECT q.run_id, q.profile, q.request_key, coalesce(a.n, 0) AS n_attempts,
       CASE WHEN no_keys THEN 'no_keys' WHEN a.n > 0 THEN 'rejected' ELSE 'never_landed' END AS reason
FROM q LEFT JOIN a ON a.run_id = q.run_id AND a.request_key IS NOT DISTINCT FROM q.request_key AND NOT no_keys
WHERE NOT coalesce(a.accepted, false)
