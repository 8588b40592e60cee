WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_id, gw, manager_id) AS held FROM holdings
)
SELECT snapshot_id, gw, a.manager_id AS manager_a, b.manager_id AS manager_b, count(*) AS shared,
       shared / (a.held + b.held - shared) AS similarity
FROM sized a JOIN sized b USING (snapshot_id, gw, player_id)
WHERE a.manager_id < b.manager_id
GROUP BY snapshot_id, gw, a.manager_id, b.manager_id, a.held, b.held
HAVING similarity >= 0.75
