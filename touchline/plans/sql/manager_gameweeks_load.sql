WITH entries AS (
    SELECT *, TRY_CAST(item ->> 'gw' AS BIGINT) AS gw FROM items WHERE kind = 'history' AND gw IS NOT NULL
), chips AS (
    SELECT snapshot_id, endpoint, gw,
           first(CASE WHEN json_type(item, 'chip') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'chip' END ORDER BY ord) AS chip
    FROM entries WHERE section = 'chips' GROUP BY ALL
)
SELECT snapshot_id, path_id AS manager_id, gw,
       TRY_CAST(item ->> 'points' AS INT) AS points,
       TRY_CAST(item ->> 'transfers' AS INT) AS transfers,
       TRY_CAST(item ->> 'transfers_cost' AS INT) AS transfers_cost,
       chip, fetched_at
FROM entries JOIN first_usable USING (snapshot_id, endpoint, path_id) LEFT JOIN chips USING (snapshot_id, endpoint, gw)
WHERE section = 'current'
QUALIFY row_number() OVER (PARTITION BY snapshot_id, endpoint, gw ORDER BY ord DESC) = 1
