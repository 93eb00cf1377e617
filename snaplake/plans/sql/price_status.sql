-- Per-asset history rows per price direction.
SELECT CASE WHEN isnan(change_percent24_hr) THEN 'STABLE' WHEN change_percent24_hr > 0 THEN 'UP'
            WHEN change_percent24_hr < 0 THEN 'DOWN' ELSE 'STABLE' END AS status_preco,
       count(*) AS n_rows
FROM asset_history GROUP BY 1
