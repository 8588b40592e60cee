WITH ahead AS (
    SELECT snapshot_id, team_id, count(*) AS open_matches, avg(difficulty) AS mean_difficulty
    FROM sides JOIN coming USING (snapshot_id)
    WHERE finished IS NOT TRUE AND event BETWEEN next_gw AND next_gw + 2 GROUP BY ALL
)
SELECT p.snapshot_id, player_id, first_name || ' ' || second_name || ' (' || team || ')' AS name, now_cost,
       (SELECT coalesce(sum(points), 0)::BIGINT FROM weekly_points w
        WHERE w.snapshot_id = p.snapshot_id AND w.player_id = p.player_id AND w.gw BETWEEN next_gw - 4 AND next_gw - 1)
           AS recent_points,
       coalesce(open_matches, 0) AS matches, mean_difficulty,
       (SELECT count(*) FROM holdings h
        WHERE h.snapshot_id = p.snapshot_id AND h.player_id = p.player_id AND h.gw = next_gw - 1) / squads AS ownership
FROM roster p JOIN coming USING (snapshot_id)
LEFT JOIN clubs USING (snapshot_id, team_id) LEFT JOIN ahead USING (snapshot_id, team_id)
LEFT JOIN squad_counts s ON s.snapshot_id = p.snapshot_id AND s.gw = next_gw - 1
