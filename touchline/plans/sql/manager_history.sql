SELECT snapshot_id, path_id AS manager_id, section, ord,
       TRY_CAST(item ->> 'gw' AS BIGINT) AS gw,
       CASE WHEN json_type(item, 'season_name') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'season_name' END AS season_name,
       TRY_CAST(item ->> 'points' AS INT) AS points,
       TRY_CAST(item ->> 'transfers' AS INT) AS transfers,
       TRY_CAST(item ->> 'transfers_cost' AS INT) AS transfers_cost,
       CASE WHEN json_type(item, 'chip') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'chip' END AS chip
FROM items WHERE kind = 'history'
