SELECT s.snapshot_id, s.path_id AS player_id, attempt, count(ord) AS history_rows,
       coalesce(sum(TRY_CAST(item ->> 'total_points' AS INT)), 0)::BIGINT AS points
FROM first_usable s
LEFT JOIN items h ON h.snapshot_id = s.snapshot_id AND h.endpoint = s.endpoint AND section = 'history'
WHERE s.kind = 'summary'
GROUP BY ALL
