-- Declared storage types against the history tables' column types.
WITH actual AS (
  SELECT CASE table_name WHEN 'asset_history' THEN 'per_asset' ELSE 'bulk' END AS profile,
         column_name AS storage_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'DATE' THEN 'date' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name IN ('asset_history', 'bulk_history')
)
SELECT c.profile, c.position, c.storage_name, c.spark_type, a.actual_type,
       coalesce(a.actual_type = c.spark_type, FALSE) AS ok
FROM column_aliases c LEFT JOIN actual a ON a.profile = c.profile AND a.storage_name = c.storage_name
