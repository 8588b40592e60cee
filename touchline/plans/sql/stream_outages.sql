WITH marked AS (
    SELECT snapshot_id, endpoint, fetched_at,
           fetched_at > lag(fetched_at) OVER (PARTITION BY snapshot_id ORDER BY fetched_at) + INTERVAL 10 SECOND
               AS begins
    FROM parsed WHERE status IS DISTINCT FROM 200
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY snapshot_id ORDER BY fetched_at) AS burst FROM marked
)
SELECT snapshot_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
       count(DISTINCT endpoint) AS endpoints
FROM numbered GROUP BY snapshot_id, burst HAVING count(*) >= 5
