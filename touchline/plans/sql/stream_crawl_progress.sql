SELECT b.snapshot_id, count(p.id) AS listed, count(s.attempt) AS fetched, listed - fetched AS missing,
       coalesce(sum(json_array_length(s.doc, '$.history')), 0)::BIGINT AS history_rows,
       CASE WHEN missing = 0 THEN greatest(max(b.fetched_at), max(s.fetched_at)) END AS completed_at
FROM first_usable b
LEFT JOIN fetched_players p ON p.snapshot_id = b.snapshot_id
LEFT JOIN first_usable s ON s.snapshot_id = b.snapshot_id AND s.kind = 'summary' AND s.path_id = p.id
WHERE b.kind = 'bootstrap' AND json_type(b.doc, '$.elements') = 'ARRAY'
GROUP BY b.snapshot_id
