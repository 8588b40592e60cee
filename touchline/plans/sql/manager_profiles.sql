SELECT snapshot_id, path_id AS manager_id,
       doc ->> 'squad_name' AS squad_name,
       doc ->> 'country' AS country,
       TRY_CAST(doc ->> 'favourite_team' AS BIGINT) AS favourite_team,
       TRY_CAST(regexp_replace(doc ->> 'joined_time', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ) AS joined_time,
       CASE WHEN json_type(doc, '$.leagues') = 'ARRAY' THEN json_array_length(doc, '$.leagues')::BIGINT END
           AS league_count
FROM first_usable WHERE kind = 'profile'
