-- Per UTC day, the five largest rises and falls of the 24-hour change from each asset's last snapshot of the day.
WITH last AS (
  SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS dt_referencia, id AS cod_id,
         max({'ts': ingestion_timestamp, 'sf': source_file, 'v': change_percent24_hr}).v AS change
  FROM asset_history
  WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL AND change_percent24_hr IS NOT NULL
    AND NOT isnan(change_percent24_hr)
  GROUP BY 1, 2
), movers AS (
  SELECT *, CASE WHEN change > 0 THEN 'UP' WHEN change < 0 THEN 'DOWN' END AS direction FROM last
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dt_referencia, direction ORDER BY abs(change) DESC, cod_id) AS posicao
  FROM movers WHERE direction IS NOT NULL
)
SELECT dt_referencia, direction, CAST(posicao AS INTEGER) AS posicao, cod_id, change AS percent_mudanca_24hrs
FROM ranked WHERE posicao <= 5
