SELECT snapshot_id, path_id AS player_id, ord,
       TRY_CAST(item ->> 'fixture_id' AS BIGINT) AS fixture_id,
       TRY_CAST(item ->> 'gw' AS BIGINT) AS gw,
       TRY_CAST(item ->> 'opponent_team' AS BIGINT) AS opponent_team,
       TRY_CAST(item ->> 'was_home' AS BOOLEAN) AS was_home,
       TRY_CAST(item ->> 'minutes_played' AS INT) AS minutes_played,
       TRY_CAST(item ->> 'goals_scored' AS INT) AS goals_scored,
       TRY_CAST(item ->> 'assists' AS INT) AS assists,
       TRY_CAST(item ->> 'total_points' AS INT) AS total_points,
       TRY_CAST(item ->> 'price' AS INT) AS price,
       CASE WHEN json_type(item, 'expected_goals') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'expected_goals' END AS expected_goals,
       TRY_CAST(item ->> 'tackles' AS INT) AS tackles
FROM items h SEMI JOIN fetched_players p ON p.snapshot_id = h.snapshot_id AND p.id = h.path_id
WHERE section = 'history'
