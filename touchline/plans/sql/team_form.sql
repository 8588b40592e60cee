WITH seasons AS (
    SELECT snapshot_id, team_id,
           coalesce(string_agg(letter, '' ORDER BY event NULLS LAST, kickoff_time NULLS LAST, ord, was_home DESC), '')
               AS letters
    FROM clubs LEFT JOIN outcomes USING (snapshot_id, team_id) GROUP BY ALL
)
SELECT snapshot_id, team_id, right(letters, 5) AS form,
       length(replace(replace(form, 'W', 'DDD'), 'L', '')) AS form_points,
       length(regexp_extract(letters, '(W+|D+|L+)$')) AS current_run,
       coalesce(list_max([length(run) FOR run IN regexp_extract_all(letters, 'W+')]), 0) AS longest_wins,
       coalesce(list_max([length(run) FOR run IN regexp_extract_all(letters, '[WD]+')]), 0) AS longest_unbeaten
FROM seasons
