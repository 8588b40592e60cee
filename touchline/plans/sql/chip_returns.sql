WITH played AS (
    SELECT *, avg(points) FILTER (chip IS NULL) OVER (PARTITION BY snapshot_id, gw) AS baseline,
           count(*) OVER (PARTITION BY snapshot_id, gw, chip) AS weekly_uses
    FROM last_fetches
)
SELECT snapshot_id, chip, count(*) AS uses, first(gw ORDER BY weekly_uses DESC, gw) AS peak_gw,
       count(points + baseline) AS compared, avg(points) FILTER (baseline IS NOT NULL) AS mean_points,
       avg(baseline) FILTER (points IS NOT NULL) AS mean_baseline
FROM played WHERE chip IS NOT NULL GROUP BY ALL
