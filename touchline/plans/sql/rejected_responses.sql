SELECT snapshot_id, endpoint, attempt, status, reason,
       bool_or(reason IS NULL) OVER (PARTITION BY snapshot_id, endpoint) AS recovered
FROM checked
QUALIFY reason IS NOT NULL
