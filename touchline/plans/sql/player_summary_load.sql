SELECT snapshot_id, path_id AS player_id, section, ord,
       TRY_CAST(item ->> 'fixture_id' AS BIGINT) AS fixture_id,
       TRY_CAST(item ->> 'gw' AS BIGINT) AS gw,
       TRY_CAST(item ->> 'opponent_team' AS BIGINT) AS opponent_team,
       TRY_CAST(item ->> 'is_home' AS BOOLEAN) AS is_home,
       TRY_CAST(item ->> 'difficulty' AS INT) AS difficulty,
       CASE WHEN json_type(item, 'season_name') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'season_name' END AS season_name,
       TRY_CAST(item ->> 'minutes_played' AS INT) AS minutes_played,
       TRY_CAST(item ->> 'total_points' AS INT) AS total_points
FROM items WHERE kind = 'summary'
