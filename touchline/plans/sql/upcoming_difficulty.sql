SELECT c.snapshot_id, c.team_id, team, next_gw, count(s.ord) AS matches, count(*) FILTER (was_home) AS home_matches,
       avg(difficulty) AS mean_difficulty,
       row_number() OVER (PARTITION BY c.snapshot_id ORDER BY mean_difficulty NULLS LAST, matches DESC, c.team_id)
           AS ease_rank
FROM clubs c JOIN coming USING (snapshot_id)
LEFT JOIN sides s ON s.snapshot_id = c.snapshot_id AND s.team_id = c.team_id AND finished IS NOT TRUE
                 AND event BETWEEN next_gw AND next_gw + 4
GROUP BY c.snapshot_id, c.team_id, team, next_gw
