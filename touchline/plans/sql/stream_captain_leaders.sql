SELECT snapshot_id, gw,
       row_number() OVER (PARTITION BY snapshot_id, gw ORDER BY count(DISTINCT manager_id) DESC, player_id)
           AS captain_rank,
       player_id, web_name AS name, count(DISTINCT manager_id) AS captains
FROM picks LEFT JOIN roster USING (snapshot_id, player_id)
WHERE is_captain GROUP BY snapshot_id, gw, player_id, web_name
QUALIFY captain_rank <= 3
