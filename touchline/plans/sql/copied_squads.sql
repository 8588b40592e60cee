SELECT snapshot_id, gw, manager_id, min(manager_id) OVER same AS group_id, count(*) OVER same AS group_size
FROM (SELECT snapshot_id, gw, manager_id, list(player_id ORDER BY player_id) AS ids FROM holdings GROUP BY ALL)
WINDOW same AS (PARTITION BY snapshot_id, gw, ids)
QUALIFY group_size > 1
