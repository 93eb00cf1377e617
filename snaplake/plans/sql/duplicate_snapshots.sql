-- (id, ingestion time) pairs held by more than one per-asset history row.
SELECT id, ingestion_timestamp, count(*) AS qtd
FROM asset_history GROUP BY id, ingestion_timestamp HAVING count(*) > 1
