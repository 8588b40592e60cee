WITH spans AS (
    SELECT snapshot_id, manager_id, min(gw) AS cohort_gw,
           coalesce(max(gw) FILTER (transfers > 0 OR chip IS NOT NULL), min(gw)) AS last_action
    FROM last_fetches GROUP BY ALL
)
SELECT snapshot_id, cohort_gw, gw, count(*) AS cohort_size, count(*) FILTER (last_action >= gw) AS active,
       active / cohort_size AS retention
FROM spans JOIN (SELECT DISTINCT snapshot_id, gw FROM manager_gameweeks) USING (snapshot_id)
WHERE gw >= cohort_gw GROUP BY snapshot_id, cohort_gw, gw
