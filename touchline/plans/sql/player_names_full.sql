SELECT p.snapshot_id, p.id,
       (CASE WHEN json_type(item, 'first_name') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'first_name' END)
       || ' ' || (CASE WHEN json_type(item, 'second_name') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'second_name' END)
       || ' (' || short_name || ')' AS name
FROM fetched_players p SEMI JOIN sound_team_lists USING (snapshot_id)
LEFT JOIN fetched_teams t ON t.snapshot_id = p.snapshot_id AND t.id = TRY_CAST(item ->> 'team' AS BIGINT)
