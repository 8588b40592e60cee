WITH tallies AS (
    SELECT c.snapshot_id, gw, c.team_id, team_ord, count(earned) AS gp,
           coalesce(sum(earned), 0)::BIGINT AS pts, coalesce(sum(margin), 0)::BIGINT AS gd
    FROM clubs c JOIN (SELECT DISTINCT snapshot_id, event AS gw FROM outcomes WHERE gw IS NOT NULL) USING (snapshot_id)
    LEFT JOIN outcomes o ON o.snapshot_id = c.snapshot_id AND o.team_id = c.team_id AND o.event <= gw
    GROUP BY ALL
), placed AS (
    SELECT * EXCLUDE (team_ord),
           row_number() OVER (PARTITION BY snapshot_id, gw ORDER BY pts DESC, gd DESC, team_ord, team_id) AS position
    FROM tallies
)
SELECT *, lag(position) OVER (PARTITION BY snapshot_id, team_id ORDER BY gw) - position AS movement FROM placed
