SELECT s.snapshot_id, t.team,
       row_number() OVER (PARTITION BY s.snapshot_id, t.team ORDER BY event NULLS LAST, was_home DESC, ord) AS slot,
       ord, event, was_home, o.team || if(was_home, ' (H)', ' (A)') AS opponent, difficulty
FROM sides s JOIN clubs t USING (snapshot_id, team_id)
LEFT JOIN clubs o ON o.snapshot_id = s.snapshot_id AND o.team_id = s.opponent_id
