SELECT p.snapshot_id, p.id AS player_id,
       CASE WHEN json_type(item, 'web_name') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'web_name' END AS name,
       count(attempt) AS attempts
FROM fetched_players p
LEFT JOIN checked c ON c.snapshot_id = p.snapshot_id AND c.kind = 'summary' AND c.path_id = p.id
GROUP BY ALL
HAVING count(attempt) = count(reason)
