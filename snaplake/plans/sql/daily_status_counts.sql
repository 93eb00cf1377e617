-- Per-asset snapshots per UTC day and price direction.
SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS dt_referencia,
       CASE WHEN isnan(change_percent24_hr) THEN 'STABLE' WHEN change_percent24_hr > 0 THEN 'UP'
            WHEN change_percent24_hr < 0 THEN 'DOWN' ELSE 'STABLE' END AS status_preco,
       count(*) AS n_rows
FROM asset_history GROUP BY 1, 2
