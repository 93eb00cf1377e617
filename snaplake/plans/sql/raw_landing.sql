-- Every distinct landed response with its UTC fetch date.
SELECT DISTINCT ON (response_id) response_id, run_id, request_key, status, body, fetched_at,
       CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date
FROM api_responses ORDER BY response_id
