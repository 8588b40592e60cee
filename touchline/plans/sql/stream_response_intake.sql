SELECT snapshot_id, endpoint, count(*) AS attempts, count(reason) AS failures,
       min(attempt) FILTER (reason IS NULL) AS kept_attempt,
       arg_min(strlen(body), attempt) FILTER (reason IS NULL) AS body_bytes,
       last(status ORDER BY attempt) AS last_status
FROM checked GROUP BY ALL
