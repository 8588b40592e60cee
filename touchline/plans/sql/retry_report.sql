WITH tries AS (
    SELECT snapshot_id, endpoint, count(*) AS made, min(attempt) AS lowest,
           min(attempt) FILTER (reason IS NULL) AS good,
           epoch_us(arg_min(fetched_at, attempt) FILTER (reason IS NULL)) - epoch_us(arg_min(fetched_at, attempt))
               AS waited
    FROM checked GROUP BY ALL
)
SELECT snapshot_id, count(*) AS endpoints, sum(made)::BIGINT AS attempts,
       count(*) FILTER (good = lowest) AS first_try, count(*) FILTER (good > lowest) AS recovered,
       count(*) FILTER (good IS NULL) AS never, max(made) AS most_attempts,
       avg(waited / 1e6) FILTER (good > lowest) AS mean_wait_seconds
FROM tries GROUP BY ALL
