-- UTC calendar date of every distinct ingestion time.
SELECT DISTINCT ingestion_timestamp, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS dt_referencia
FROM asset_history
