WITH deadlines AS (
    SELECT snapshot_id, id, TRY_CAST(regexp_replace(deadline_time, '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ) AS deadline
    FROM gameweeks
)
SELECT f.snapshot_id, ord, event, d.id AS deadline_gw,
       (epoch_us(kickoff_time) - epoch_us(deadline)) / 3.6e9 AS hours_after, event IS DISTINCT FROM d.id AS mismatch
FROM fixtures f LEFT JOIN deadlines d ON d.snapshot_id = f.snapshot_id AND deadline <= kickoff_time
WHERE kickoff_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.snapshot_id, ord ORDER BY deadline DESC, d.id DESC) = 1
