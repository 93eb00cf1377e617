-- Assets whose rank moved by more than 2 places between the first and last ranked snapshot of a UTC day.
WITH ranked AS (
  SELECT id, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS dt_referencia, rank,
         row_number() OVER (PARTITION BY id, CAST(timezone('UTC', ingestion_timestamp) AS DATE)
                            ORDER BY ingestion_timestamp, source_file, rank) AS first_pos,
         row_number() OVER (PARTITION BY id, CAST(timezone('UTC', ingestion_timestamp) AS DATE)
                            ORDER BY ingestion_timestamp DESC, source_file DESC, rank DESC) AS last_pos,
         count(*) OVER (PARTITION BY id, CAST(timezone('UTC', ingestion_timestamp) AS DATE)) AS n_snapshots
  FROM asset_history
  WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL AND rank IS NOT NULL
)
SELECT f.id AS cod_id, f.dt_referencia, f.rank AS first_rank, l.rank AS last_rank,
       l.rank - f.rank AS rank_move, f.n_snapshots
FROM ranked f JOIN ranked l ON f.id = l.id AND f.dt_referencia = l.dt_referencia
WHERE f.first_pos = 1 AND l.last_pos = 1 AND abs(l.rank - f.rank) > 2
