WITH joined AS (
    SELECT DISTINCT snapshot_id, unnest(leagues).id AS league_id, manager_id, squad_name FROM managers
), totals AS (
    SELECT snapshot_id, league_id, manager_id, squad_name, coalesce(sum(net_points), 0)::BIGINT AS total_points
    FROM joined LEFT JOIN last_fetches USING (snapshot_id, manager_id) WHERE league_id IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER league AS members, rank() OVER (league ORDER BY total_points DESC) AS league_rank,
       max(total_points) OVER league - total_points AS behind
FROM totals WINDOW league AS (PARTITION BY snapshot_id, league_id)
