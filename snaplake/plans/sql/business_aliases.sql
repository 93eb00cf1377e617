-- Per-asset history renamed to report names by the stored column map.
SELECT id AS cod_id, rank AS ranking, symbol AS cod_symbol, name AS nome_crypto, supply AS suprimento,
       max_supply AS max_suprimento, market_cap_usd AS cap_mercado_usd, volume_usd24_hr AS volume_usd_24hrs,
       price_usd AS preco_usd, change_percent24_hr AS percent_mudanca_24hrs, vwap24_hr AS maior_alta_24hrs,
       explorer AS endereco_eletronico, asset_id_param AS cod_id_crypto, source_file AS arquivo_ref,
       ingestion_timestamp AS dt_hr_ingestao
FROM asset_history
