-- One-row quality summary of the latest per-asset rows.
SELECT count(*) AS total_linhas,
       count(DISTINCT id) AS total_ativos,
       count(*) FILTER (WHERE price_usd IS NULL) AS price_usd_nulo,
       count(*) FILTER (WHERE symbol IS NULL) AS symbol_nulo
FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
                                        price_usd DESC NULLS LAST, symbol DESC NULLS LAST) AS rn
  FROM asset_history
) WHERE rn = 1
