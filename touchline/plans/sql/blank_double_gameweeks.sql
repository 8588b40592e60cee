SELECT snapshot_id, team_id, g.id AS gw, count(DISTINCT s.id) FILTER (event = g.id) AS matches,
       if(matches = 0, 'blank', 'double') AS kind, count(DISTINCT s.id) FILTER (event IS NULL) AS unscheduled
FROM clubs JOIN gameweeks g USING (snapshot_id) LEFT JOIN sides s USING (snapshot_id, team_id)
GROUP BY snapshot_id, team_id, g.id
HAVING matches <> 1
