-- One request row per kept key of each per-asset run and one per bulk run, with its URL.
-- Values are encoded as in HTML forms: url_encode, then space as '+', '*' kept and '~' encoded.
WITH k AS (
  SELECT *, list_filter(list_transform(string_split(asset_ids, ','), lambda x: trim(x)), lambda x: x <> '') AS keys
  FROM fetch_runs
), per_asset AS (
  SELECT run_id, CAST(generate_subscripts(keys, 1) AS INTEGER) AS seq, unnest(keys) AS request_key,
         base_url, search, page_limit, page_offset
  FROM k WHERE profile = 'per_asset'
)
SELECT run_id, seq, request_key,
       base_url || '?search=' || replace(replace(replace(url_encode(coalesce(search, '')), '%20', '+'), '%2A', '*'), '~', '%7E') || '&ids=' || replace(replace(replace(url_encode(request_key), '%20', '+'), '%2A', '*'), '~', '%7E')
         || '&limit=' || page_limit || '&offset=' || page_offset AS url,
       page_limit, page_offset
FROM per_asset
UNION ALL
SELECT run_id, 1, NULL,
       base_url || '?search=' || replace(replace(replace(url_encode(coalesce(search, '')), '%20', '+'), '%2A', '*'), '~', '%7E') || '&ids=' || replace(replace(replace(url_encode(array_to_string(keys, ',')), '%20', '+'), '%2A', '*'), '~', '%7E')
         || '&limit=' || page_limit || '&offset=' || page_offset,
       page_limit, page_offset
FROM k WHERE profile = 'bulk'
