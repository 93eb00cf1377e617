-- Consecutive distinct snapshot times of an asset more than 6 hours apart.
SELECT id, gap_start, gap_end, gap_hours FROM (
  SELECT id, lag(ingestion_timestamp) OVER (PARTITION BY id ORDER BY ingestion_timestamp) AS gap_start,
         ingestion_timestamp AS gap_end,
         (epoch_us(ingestion_timestamp)
          - epoch_us(lag(ingestion_timestamp) OVER (PARTITION BY id ORDER BY ingestion_timestamp))) / 3600000000.0
           AS gap_hours
  FROM (SELECT DISTINCT id, ingestion_timestamp FROM asset_history
        WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL)
) WHERE gap_hours > 6
