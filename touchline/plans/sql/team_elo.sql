WITH RECURSIVE rated AS (
    SELECT f.snapshot_id, team_h, team_a, (sign(team_h_score - team_a_score) + 1) / 2 AS result,
           row_number() OVER (PARTITION BY f.snapshot_id ORDER BY kickoff_time NULLS LAST, ord) AS step
    FROM fixtures f
    JOIN clubs h ON h.snapshot_id = f.snapshot_id AND h.team_id = team_h
    JOIN clubs a ON a.snapshot_id = f.snapshot_id AND a.team_id = team_a
    WHERE finished AND result IS NOT NULL AND team_h <> team_a
), replay AS (
    SELECT snapshot_id, team_id, 0::BIGINT AS step, 0::BIGINT AS played, 1500::DOUBLE AS elo FROM clubs
    UNION ALL
    SELECT r.snapshot_id, team_id, m.step, played + (team_id IN (team_h, team_a))::INT,
           elo + ((team_id = team_h)::INT - (team_id = team_a)::INT) * 20 * (result - 1 / (1 + pow(10,
               (sum(CASE team_id WHEN team_a THEN elo WHEN team_h THEN -elo END) OVER (PARTITION BY r.snapshot_id) - 60)
               / 400)))
    FROM replay r JOIN rated m ON m.snapshot_id = r.snapshot_id AND m.step = r.step + 1
)
SELECT snapshot_id, team_id, max(played) AS matches, arg_max(elo, step) AS rating, max(elo) AS peak
FROM replay GROUP BY ALL
