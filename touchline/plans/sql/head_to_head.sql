SELECT competition_id, t.team, o.team AS opponent, count(*) AS gp, count(*) FILTER (letter = 'W') AS w,
       count(*) FILTER (letter = 'D') AS d, count(*) FILTER (letter = 'L') AS l,
       coalesce(sum(s.gf), 0)::BIGINT AS gf, coalesce(sum(s.ga), 0)::BIGINT AS ga, max(kickoff_time) AS last_met
FROM outcomes s JOIN last_captures USING (snapshot_id) JOIN clubs t USING (snapshot_id, team_id)
JOIN clubs o ON o.snapshot_id = s.snapshot_id AND o.team_id = s.opponent_id
WHERE t.team <> o.team
GROUP BY ALL
