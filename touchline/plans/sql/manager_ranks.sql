WITH totals AS (
    SELECT snapshot_id, manager_id, gw, net_points,
           (sum(net_points) OVER (PARTITION BY snapshot_id, manager_id ORDER BY gw))::BIGINT AS total_points
    FROM last_fetches
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY snapshot_id, gw ORDER BY net_points DESC) AS gw_rank,
           rank() OVER (PARTITION BY snapshot_id, gw ORDER BY total_points DESC) AS overall_rank
    FROM totals
)
SELECT *, lag(overall_rank) OVER (PARTITION BY snapshot_id, manager_id ORDER BY gw) - overall_rank AS movement
FROM ranked
