WITH complete AS (
    SELECT * FROM holdings QUALIFY count(*) OVER (PARTITION BY snapshot_id, manager_id, gw) = 15
), both_squads AS (
    SELECT * FROM (SELECT *, 'in' AS side FROM complete UNION ALL SELECT * REPLACE (gw + 1 AS gw), 'out' FROM complete)
    QUALIFY count(*) OVER (PARTITION BY snapshot_id, manager_id, gw) = 30
), moves AS (
    SELECT snapshot_id, manager_id, gw, player_id, min(side) AS direction
    FROM both_squads GROUP BY ALL HAVING count(*) = 1
)
SELECT m.*, coalesce(sum(points) FILTER (w.gw BETWEEN m.gw AND m.gw + 2), 0)::BIGINT AS next_points
FROM moves m LEFT JOIN weekly_points w USING (snapshot_id, player_id) GROUP BY ALL
