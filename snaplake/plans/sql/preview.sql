-- First five per-asset history rows by time, source file and id.
SELECT * FROM asset_history
ORDER BY ingestion_timestamp ASC NULLS LAST, source_file ASC NULLS LAST, id ASC NULLS LAST
LIMIT 5
