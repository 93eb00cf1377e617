-- Current state of each asset with report names, UTC reference date, price direction and market-cap band.
SELECT id AS cod_id, rank AS ranking, symbol AS cod_symbol, name AS nome_crypto, supply AS suprimento,
       max_supply AS max_suprimento, market_cap_usd AS cap_mercado_usd, volume_usd24_hr AS volume_usd_24hrs,
       price_usd AS preco_usd, change_percent24_hr AS percent_mudanca_24hrs, vwap24_hr AS maior_alta_24hrs,
       explorer AS endereco_eletronico, asset_id_param AS cod_id_crypto, source_file AS arquivo_ref,
       ingestion_timestamp AS dt_hr_ingestao,
       CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS dt_referencia,
       CASE WHEN isnan(change_percent24_hr) THEN 'STABLE' WHEN change_percent24_hr > 0 THEN 'UP'
            WHEN change_percent24_hr < 0 THEN 'DOWN' ELSE 'STABLE' END AS status_preco,
       CASE WHEN isnan(market_cap_usd) THEN 'SMALL CAP' WHEN market_cap_usd >= 1e11 THEN 'MEGA CAP'
            WHEN market_cap_usd >= 1e10 THEN 'LARGE CAP' WHEN market_cap_usd >= 1e9 THEN 'MID CAP'
            ELSE 'SMALL CAP' END AS classificacao_market_cap
FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
                                        rank DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST, supply DESC NULLS LAST, max_supply DESC NULLS LAST, market_cap_usd DESC NULLS LAST, volume_usd24_hr DESC NULLS LAST, price_usd DESC NULLS LAST, change_percent24_hr DESC NULLS LAST, vwap24_hr DESC NULLS LAST, explorer DESC NULLS LAST, asset_id_param DESC NULLS LAST) AS rn
  FROM asset_history
) WHERE rn = 1
