-- Ids held by more than one per-asset history row.
SELECT id, count(*) AS qtd FROM asset_history GROUP BY id HAVING count(*) > 1
