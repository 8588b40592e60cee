SELECT to_timestamp(tick * 300) AS window_start, count(*) AS attempts, count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (status IS DISTINCT FROM 200) AS http_failures, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status = 200 AND doc IS NULL) AS bad_bodies,
       (http_failures + bad_bodies) / attempts AS failure_rate
FROM (SELECT *, floor(epoch(fetched_at) / 300) - unnest([0, 1]) AS tick FROM parsed)
GROUP BY tick
