WITH costs AS (
    SELECT snapshot_id, team_id, event, coalesce(min(difficulty) FILTER (finished IS NOT TRUE), 6) AS cost
    FROM clubs JOIN coming USING (snapshot_id) JOIN (SELECT snapshot_id, id AS event FROM gameweeks) USING (snapshot_id)
    LEFT JOIN sides USING (snapshot_id, team_id, event)
    WHERE event >= next_gw GROUP BY ALL
)
SELECT snapshot_id, a.team_id, b.team_id AS partner_id, sum(least(a.cost, b.cost))::BIGINT AS pair_cost,
       sum(a.cost)::BIGINT AS solo_cost
FROM costs a JOIN costs b USING (snapshot_id, event)
WHERE a.team_id <> b.team_id
GROUP BY snapshot_id, a.team_id, b.team_id
QUALIFY row_number() OVER (PARTITION BY snapshot_id, a.team_id ORDER BY pair_cost, b.team_id) = 1
