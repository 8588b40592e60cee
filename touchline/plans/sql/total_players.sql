SELECT snapshot_id, TRY_CAST(doc ->> 'total_players' AS BIGINT) AS total_players
FROM first_usable WHERE kind = 'bootstrap'
