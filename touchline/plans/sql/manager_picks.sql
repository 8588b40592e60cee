SELECT snapshot_id, path_id AS manager_id, split_part(endpoint, '/', 4)::BIGINT AS gw, ord,
       TRY_CAST(item ->> 'slot' AS INT) AS slot,
       TRY_CAST(item ->> 'player_id' AS BIGINT) AS player_id,
       TRY_CAST(item ->> 'multiplier' AS INT) AS multiplier,
       TRY_CAST(item ->> 'is_captain' AS BOOLEAN) AS is_captain,
       TRY_CAST(item ->> 'is_vice_captain' AS BOOLEAN) AS is_vice_captain,
       doc ->> 'active_chip' AS active_chip,
       TRY_CAST(doc ->> '$.entry_history.points' AS INT) AS points,
       TRY_CAST(doc ->> '$.entry_history.transfers_cost' AS INT) AS transfers_cost
FROM items JOIN first_usable USING (snapshot_id, endpoint, kind, path_id) WHERE kind = 'picks'
