-- Versions of each asset's symbol and name with their time of validity.
WITH s AS (SELECT DISTINCT ON (id, ingestion_timestamp) id, ingestion_timestamp, symbol, name FROM asset_polls),
p AS (
  SELECT *, row_number() OVER w AS place, lag(symbol) OVER w AS symbol_before, lag(name) OVER w AS name_before
  FROM s WINDOW w AS (PARTITION BY id ORDER BY ingestion_timestamp)
), v AS (
  SELECT *, sum(CASE WHEN place = 1 OR symbol IS DISTINCT FROM symbol_before OR name IS DISTINCT FROM name_before
                     THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY ingestion_timestamp) AS version FROM p
), g AS (
  SELECT id, version, any_value(symbol) AS symbol, any_value(name) AS name, min(ingestion_timestamp) AS valid_from,
         count(*) AS n_snapshots FROM v GROUP BY id, version
)
SELECT id, CAST(version AS INTEGER) AS version, symbol, name, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, n_snapshots FROM g
