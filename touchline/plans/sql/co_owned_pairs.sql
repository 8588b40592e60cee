WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_id, gw, player_id) AS owners FROM holdings
)
SELECT snapshot_id, gw,
       row_number() OVER (PARTITION BY snapshot_id, gw ORDER BY count(*) DESC, a.player_id, b.player_id) AS pair_rank,
       a.player_id AS player_a, b.player_id AS player_b, count(*) AS together,
       count(*) * squads / (a.owners * b.owners) AS lift
FROM owned a JOIN owned b USING (snapshot_id, gw, manager_id) JOIN squad_counts USING (snapshot_id, gw)
WHERE a.player_id < b.player_id
GROUP BY snapshot_id, gw, a.player_id, b.player_id, a.owners, b.owners, squads
HAVING count(*) >= 2
QUALIFY pair_rank <= 20
