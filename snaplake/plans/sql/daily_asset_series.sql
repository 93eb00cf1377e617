-- Each asset's last snapshot of each UTC day with the day's row count.
SELECT id AS cod_id, dt_referencia, ingestion_timestamp AS dt_hr_ingestao, price_usd AS preco_usd,
       volume_usd24_hr AS volume_usd_24hrs, market_cap_usd AS cap_mercado_usd, n_snapshots
FROM (
  SELECT *, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS dt_referencia,
         row_number() OVER (PARTITION BY id, CAST(timezone('UTC', ingestion_timestamp) AS DATE)
                            ORDER BY ingestion_timestamp DESC, source_file DESC NULLS LAST,
                                     price_usd DESC NULLS LAST, volume_usd24_hr DESC NULLS LAST,
                                     market_cap_usd DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY id, CAST(timezone('UTC', ingestion_timestamp) AS DATE)) AS n_snapshots
  FROM asset_history
  WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL
) WHERE rn = 1
