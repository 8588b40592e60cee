WITH fetches AS (
    SELECT snapshot_id, manager_id, gw, count(DISTINCT coalesce(points::VARCHAR, '')) AS opinions
    FROM manager_gameweeks GROUP BY ALL
)
SELECT snapshot_id, manager_id, count(*) AS gameweeks, sum(net_points)::BIGINT AS total_points, max(gw) AS last_gw,
       last(points ORDER BY gw) AS last_points, count(*) FILTER (opinions > 1) AS corrected
FROM last_fetches JOIN fetches USING (snapshot_id, manager_id, gw) GROUP BY ALL
