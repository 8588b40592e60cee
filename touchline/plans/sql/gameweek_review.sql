WITH weeks AS (
    SELECT DISTINCT snapshot_id, TRY_CAST(item ->> 'id' AS BIGINT) AS gw
    FROM items WHERE section = 'events' AND gw IS NOT NULL
), played AS (
    SELECT snapshot_id, event AS gw, count(*) AS matches FROM fetched_fixtures WHERE finished GROUP BY ALL
), earned AS (
    SELECT snapshot_id, path_id AS player_id, TRY_CAST(item ->> 'gw' AS BIGINT) AS gw,
           coalesce(sum(TRY_CAST(item ->> 'total_points' AS INT)), 0) AS points
    FROM items h SEMI JOIN fetched_players p ON p.snapshot_id = h.snapshot_id AND p.id = h.path_id
    WHERE section = 'history' GROUP BY ALL
), best_players AS (
    SELECT snapshot_id, gw, first(player_id ORDER BY points DESC, player_id) AS top_player FROM earned GROUP BY ALL
), picked AS (
    SELECT snapshot_id, path_id AS manager_id, TRY_CAST(split_part(endpoint, '/', 4) AS BIGINT) AS gw,
           TRY_CAST(item ->> 'player_id' AS BIGINT) AS player_id, TRY_CAST(item ->> 'multiplier' AS INT) AS multiplier
    FROM items WHERE section = 'picks'
), scored AS (
    SELECT snapshot_id, gw, manager_id, coalesce(sum(multiplier * points), 0) AS score
    FROM picked LEFT JOIN earned USING (snapshot_id, gw, player_id) GROUP BY ALL
), field AS (
    SELECT snapshot_id, gw, count(*) AS squads, avg(score) AS mean_score,
           first(manager_id ORDER BY score DESC, manager_id) AS top_manager
    FROM scored GROUP BY ALL
), squad_names AS (
    SELECT snapshot_id, path_id AS top_manager, doc ->> 'squad_name' AS top_squad_name
    FROM first_usable WHERE kind = 'profile'
), results AS (
    SELECT snapshot_id, TRY_CAST(item ->> 'gw' AS BIGINT) AS gw, TRY_CAST(item ->> 'points' AS INT) AS points
    FROM items WHERE section = 'current'
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, endpoint, gw ORDER BY ord DESC) = 1
), reported AS (
    SELECT snapshot_id, gw, avg(points) AS mean_reported FROM results GROUP BY ALL
)
SELECT snapshot_id, gw, coalesce(matches, 0) AS matches, top_player, coalesce(squads, 0) AS squads,
       mean_score, top_manager, top_squad_name, mean_reported
FROM weeks
LEFT JOIN played USING (snapshot_id, gw)
LEFT JOIN best_players USING (snapshot_id, gw)
LEFT JOIN field USING (snapshot_id, gw)
LEFT JOIN reported USING (snapshot_id, gw)
LEFT JOIN squad_names USING (snapshot_id, top_manager)
