WITH scored AS (
    SELECT places.*, coalesce(points, 0) AS made FROM places LEFT JOIN weekly_points USING (snapshot_id, gw, player_id)
)
SELECT snapshot_id, manager_id, gw, sum(coalesce(multiplier, 0) * made)::BIGINT AS score,
       sum(if(coalesce(multiplier, 0) = 0, made, 0))::BIGINT AS bench_points,
       arg_min(made, slot) FILTER (is_captain) AS captain_points, max(made) - captain_points AS captain_regret,
       points AS reported_points
FROM scored LEFT JOIN last_fetches USING (snapshot_id, manager_id, gw)
GROUP BY snapshot_id, manager_id, gw, points
