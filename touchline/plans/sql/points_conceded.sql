SELECT a.snapshot_id, c.team_id, element_type, team, count(DISTINCT fixture_id) AS matches, count(*) AS lines,
       sum(total_points)::BIGINT AS points, points / lines AS points_per_line,
       count(*) FILTER (total_points >= 10) AS hauls,
       rank() OVER (PARTITION BY a.snapshot_id, element_type ORDER BY points_per_line DESC) AS soft_rank
FROM outings a JOIN roster USING (snapshot_id, player_id)
JOIN clubs c ON c.snapshot_id = a.snapshot_id AND c.team_id = a.opponent_team
WHERE minutes_played > 0 AND total_points IS NOT NULL AND element_type IS NOT NULL
GROUP BY a.snapshot_id, c.team_id, element_type, team
