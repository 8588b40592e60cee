SELECT snapshot_id, id, CASE WHEN json_type(item, 'web_name') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'web_name' END AS name
FROM fetched_players
