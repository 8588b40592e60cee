WITH listed AS (
    SELECT snapshot_id, id AS fixture_id, was_home, gf AS score, finished
    FROM sides SEMI JOIN appearances USING (snapshot_id)
    QUALIFY ord = max(ord) OVER (PARTITION BY snapshot_id, id)
), counted AS (
    SELECT snapshot_id, fixture_id, was_home, score, count(player_id) AS lines,
           coalesce(sum(goals_scored), 0)::BIGINT AS player_goals
    FROM listed LEFT JOIN outings USING (snapshot_id, fixture_id, was_home) WHERE finished GROUP BY ALL
)
SELECT *, CASE WHEN score IS NULL THEN 'no_score' WHEN lines = 0 THEN 'no_lines'
               WHEN player_goals < score THEN 'too_few' WHEN player_goals > score THEN 'too_many' END AS problem
FROM counted WHERE problem IS NOT NULL
