-- Distinct bulk responses per run folder of the run's logical UTC date and time.
SELECT strftime(timezone('UTC', f.scheduled_at), '%Y%m%d') AS run_date,
       strftime(timezone('UTC', f.scheduled_at), '%Y%m%dT%H%M%S') AS run_ts,
       count(DISTINCT r.response_id) AS n_responses
FROM api_responses r JOIN fetch_runs f USING (run_id)
WHERE r.request_key IS NULL
GROUP BY 1, 2
