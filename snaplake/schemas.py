"""Storage schemas and report-name mappings of the two load profiles.

The *per-asset* profile stores one snake_case row per record of a per-asset
API call, with lineage columns.  The *bulk* profile stores lower-cased API
field names, audit columns and is partitioned by ingestion day.
"""

from __future__ import annotations

from pyspark.sql import types as T

# API record fields as they appear in response bodies (camelCase), in storage order.
API_FIELDS = [
    "id", "rank", "symbol", "name", "supply", "maxSupply", "marketCapUsd",
    "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr", "explorer",
]

# The seven API fields parsed as doubles, and the one parsed as a 64-bit integer.
DOUBLE_FIELDS = [
    "supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "priceUsd",
    "changePercent24Hr", "vwap24Hr",
]
LONG_FIELDS = ["rank"]

# The nested field that cannot be stored as a column.
NESTED_FIELD = "tokens"

# Label written into the bulk profile's ``source`` column.
BULK_SOURCE_LABEL = "assets_api"

PER_ASSET_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("rank", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("supply", T.DoubleType()),
    T.StructField("max_supply", T.DoubleType()),
    T.StructField("market_cap_usd", T.DoubleType()),
    T.StructField("volume_usd24_hr", T.DoubleType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("change_percent24_hr", T.DoubleType()),
    T.StructField("vwap24_hr", T.DoubleType()),
    T.StructField("explorer", T.StringType()),
    T.StructField("asset_id_param", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
])

BULK_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("rank", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("supply", T.DoubleType()),
    T.StructField("maxsupply", T.DoubleType()),
    T.StructField("marketcapusd", T.DoubleType()),
    T.StructField("volumeusd24hr", T.DoubleType()),
    T.StructField("priceusd", T.DoubleType()),
    T.StructField("changepercent24hr", T.DoubleType()),
    T.StructField("vwap24hr", T.DoubleType()),
    T.StructField("explorer", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("source", T.StringType()),
])

PER_ASSET_COLUMNS = PER_ASSET_SCHEMA.fieldNames()
BULK_COLUMNS = BULK_SCHEMA.fieldNames()

# Storage column -> report column of the per-asset profile, in storage order.
# These report names are the published view contract.
PER_ASSET_REPORT_NAMES = {
    "id": "cod_id",
    "rank": "ranking",
    "symbol": "cod_symbol",
    "name": "nome_crypto",
    "supply": "suprimento",
    "max_supply": "max_suprimento",
    "market_cap_usd": "cap_mercado_usd",
    "volume_usd24_hr": "volume_usd_24hrs",
    "price_usd": "preco_usd",
    "change_percent24_hr": "percent_mudanca_24hrs",
    "vwap24_hr": "maior_alta_24hrs",
    "explorer": "endereco_eletronico",
    "asset_id_param": "cod_id_crypto",
    "source_file": "arquivo_ref",
    "ingestion_timestamp": "dt_hr_ingestao",
}

# Storage column -> report column of the bulk profile, in view order.
# ingestion_date is not exposed; the source label stands in for the file reference.
BULK_REPORT_NAMES = {
    "id": "cod_id",
    "rank": "ranking",
    "symbol": "cod_symbol",
    "name": "nome_crypto",
    "supply": "suprimento",
    "maxsupply": "max_suprimento",
    "marketcapusd": "cap_mercado_usd",
    "volumeusd24hr": "volume_usd_24hrs",
    "priceusd": "preco_usd",
    "changepercent24hr": "percent_mudanca_24hrs",
    "vwap24hr": "maior_alta_24hrs",
    "explorer": "endereco_eletronico",
    "source": "arquivo_ref",
    "ingestion_timestamp": "dt_hr_ingestao",
}

# Names of the derived report columns.
REFERENCE_DATE = "dt_referencia"
PRICE_STATUS = "status_preco"
MARKET_CAP_BAND = "classificacao_market_cap"

# Columns every response row carries in the raw zone.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])
