SELECT snapshot_id, player_id, web_name AS name, team, count(*) FILTER (a.minutes_played > 0) AS played,
       coalesce(sum(a.minutes_played), 0)::BIGINT AS minutes_played,
       coalesce(sum(a.goals_scored), 0)::BIGINT AS goals_scored,
       coalesce(sum(a.assists), 0)::BIGINT AS assists,
       coalesce(sum(a.total_points), 0)::BIGINT AS total_points,
       if(sum(a.minutes_played) > 0, 90 * coalesce(sum(a.total_points), 0) / sum(a.minutes_played), NULL)
           AS points_per_90,
       sum(TRY_CAST(a.expected_goals AS DOUBLE)) FILTER (regexp_full_match(a.expected_goals, '[0-9]+(\.[0-9]+)?'))
           AS expected_goals
FROM outings a LEFT JOIN roster USING (snapshot_id, player_id) LEFT JOIN clubs USING (snapshot_id, team_id)
GROUP BY ALL
