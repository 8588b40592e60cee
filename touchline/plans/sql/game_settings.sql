SELECT snapshot_id, unnest(json_keys(doc, '$.game_settings')) AS setting,
       unnest(json_extract_string(doc, '$.game_settings.*')) AS value
FROM first_usable WHERE kind = 'bootstrap'
