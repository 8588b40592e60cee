WITH latest AS (
    SELECT * FROM holdings QUALIFY gw = max(gw) OVER (PARTITION BY snapshot_id)
), totals AS (
    SELECT snapshot_id, manager_id, coalesce(sum(net_points) FILTER (r.gw < f.gw), 0) AS total
    FROM (SELECT DISTINCT snapshot_id, manager_id, gw FROM latest) f
    LEFT JOIN last_fetches r USING (snapshot_id, manager_id) GROUP BY ALL
), classed AS (
    SELECT *, rank() OVER (PARTITION BY snapshot_id ORDER BY total DESC) - 1
              < count(*) OVER (PARTITION BY snapshot_id) / 10 AS elite
    FROM totals
), sizes AS (
    SELECT snapshot_id, count(*) FILTER (elite) AS elite_size, count(*) FILTER (NOT elite) AS other_size
    FROM classed GROUP BY ALL
)
SELECT snapshot_id, player_id, gw, count(*) FILTER (elite) AS elite_owners, count(*) FILTER (NOT elite) AS other_owners,
       elite_owners / nullif(elite_size, 0) AS elite_share, other_owners / nullif(other_size, 0) AS other_share
FROM latest JOIN classed USING (snapshot_id, manager_id) JOIN sizes USING (snapshot_id)
GROUP BY snapshot_id, player_id, gw, elite_size, other_size
