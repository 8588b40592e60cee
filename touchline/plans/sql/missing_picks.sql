WITH expected AS (
    SELECT DISTINCT snapshot_id, path_id AS manager_id, TRY_CAST(item ->> 'gw' AS BIGINT) AS gw,
           'entry/' || path_id || '/event/' || gw || '/picks/' AS endpoint
    FROM items WHERE section = 'current' AND gw > 0
)
SELECT snapshot_id, manager_id, gw, endpoint, coalesce(max(attempt), 0) + 1 AS next_attempt
FROM expected LEFT JOIN parsed USING (snapshot_id, endpoint)
GROUP BY ALL
HAVING count(*) FILTER (json_type(doc, '$.picks') = 'ARRAY') = 0
