WITH parsed AS (
    SELECT *,
           CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc,
           CASE WHEN endpoint = 'bootstrap-static/' THEN 'bootstrap'
                WHEN endpoint = 'fixtures/' THEN 'fixtures'
                WHEN regexp_full_match(endpoint, 'element-summary/[1-9][0-9]{0,17}/') THEN 'summary'
                WHEN regexp_full_match(endpoint, 'entry/[1-9][0-9]{0,17}/') THEN 'profile'
                WHEN regexp_full_match(endpoint, 'entry/[1-9][0-9]{0,17}/history/') THEN 'history'
                WHEN regexp_full_match(endpoint, 'entry/[1-9][0-9]{0,17}/event/[1-9][0-9]{0,17}/picks/') THEN 'picks'
                ELSE 'other' END AS kind,
           TRY_CAST(split_part(endpoint, '/', 2) AS BIGINT) AS path_id
    FROM (SELECT DISTINCT * FROM payloads)
), checked AS (
    SELECT *,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'http_status'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN kind = 'summary' AND json_type(doc, '$.history') IS DISTINCT FROM 'ARRAY' THEN 'missing_key'
           END AS reason
    FROM parsed
), first_usable AS (
    SELECT * FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, endpoint ORDER BY attempt) = 1
), arrays AS (
    SELECT snapshot_id, endpoint, kind, path_id, section, json_extract(json_extract(doc, path), '$[*]') AS items
    FROM first_usable
    JOIN (VALUES ('bootstrap', 'teams', '$.teams'), ('bootstrap', 'elements', '$.elements'),
                 ('bootstrap', 'events', '$.events'), ('bootstrap', 'element_types', '$.element_types'),
                 ('fixtures', 'matches', '$'), ('picks', 'picks', '$.picks'),
                 ('summary', 'history', '$.history'), ('summary', 'fixtures', '$.fixtures'),
                 ('summary', 'history_past', '$.history_past'),
                 ('history', 'current', '$.current'), ('history', 'past', '$.past'), ('history', 'chips', '$.chips')
         ) AS known (kind, section, path) USING (kind)
    WHERE json_type(doc, path) = 'ARRAY'
), items AS (
    SELECT * EXCLUDE (items), (generate_subscripts(items, 1) - 1)::INT AS ord, unnest(items) AS item FROM arrays
), fetched_teams AS (
    SELECT snapshot_id, ord, TRY_CAST(item ->> 'id' AS BIGINT) AS id,
           CASE WHEN json_type(item, 'short_name') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'short_name' END AS short_name
    FROM items WHERE section = 'teams'
), fetched_players AS (
    SELECT snapshot_id, TRY_CAST(item ->> 'id' AS BIGINT) AS id, item
    FROM items WHERE section = 'elements' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, id ORDER BY ord DESC) = 1
), fetched_fixtures AS (
    SELECT snapshot_id, ord,
           TRY_CAST(item ->> 'id' AS BIGINT) AS id,
           TRY_CAST(item ->> 'event' AS BIGINT) AS event,
           TRY_CAST(regexp_replace(item ->> 'kickoff_time', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ) AS kickoff_time,
           TRY_CAST(item ->> 'team_h' AS BIGINT) AS team_h,
           TRY_CAST(item ->> 'team_a' AS BIGINT) AS team_a,
           TRY_CAST(item ->> 'team_h_score' AS BIGINT) AS team_h_score,
           TRY_CAST(item ->> 'team_a_score' AS BIGINT) AS team_a_score,
           TRY_CAST(item ->> 'finished' AS BOOLEAN) AS finished,
           TRY_CAST(item ->> 'team_h_difficulty' AS BIGINT) AS team_h_difficulty,
           TRY_CAST(item ->> 'team_a_difficulty' AS BIGINT) AS team_a_difficulty
    FROM items WHERE section = 'matches'
), fetched_sides AS (
    SELECT *, true AS was_home, team_h AS team_id, team_a AS opponent_id, team_h_score AS gf, team_a_score AS ga,
           team_h_difficulty AS difficulty
    FROM fetched_fixtures
    UNION ALL
    SELECT *, false, team_a, team_h, team_a_score, team_h_score, team_a_difficulty FROM fetched_fixtures
), fetched_next AS (
    SELECT snapshot_id, item FROM items WHERE section = 'events' AND (item ->> 'is_next') = 'true'
    QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY ord) = 1
), sound_team_lists AS (
    SELECT snapshot_id FROM arrays WHERE section = 'teams'
    EXCEPT
    SELECT snapshot_id FROM fetched_teams GROUP BY snapshot_id HAVING count(id) > count(DISTINCT id)
), league_teams AS (
    SELECT * FROM fetched_teams SEMI JOIN sound_team_lists USING (snapshot_id)
    WHERE snapshot_id IN (SELECT snapshot_id FROM arrays WHERE section = 'matches')
), fetched_schedules AS (
    SELECT t.snapshot_id, t.short_name AS team, count(s.ord) AS matches,
           list(difficulty ORDER BY event NULLS LAST, was_home DESC, s.ord) FILTER (s.ord IS NOT NULL) AS ratings,
           list(o.short_name || if(was_home, ' (H)', ' (A)') ORDER BY event NULLS LAST, was_home DESC, s.ord)
               FILTER (s.ord IS NOT NULL) AS labels
    FROM league_teams t
    LEFT JOIN fetched_sides s ON s.snapshot_id = t.snapshot_id AND s.team_id = t.id
    LEFT JOIN league_teams o ON o.snapshot_id = t.snapshot_id AND o.id = s.opponent_id
    WHERE t.short_name IS NOT NULL
    GROUP BY t.snapshot_id, t.short_name
), sides AS (
    SELECT *, true AS was_home, team_h AS team_id, team_a AS opponent_id, team_h_score AS gf, team_a_score AS ga,
           team_h_difficulty AS difficulty
    FROM fixtures
    UNION ALL
    SELECT *, false, team_a, team_h, team_a_score, team_h_score, team_a_difficulty FROM fixtures
), outcomes AS (
    SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS letter,
           CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS earned,
           coalesce(gf, 0) - coalesce(ga, 0) AS margin
    FROM sides WHERE finished
), clubs AS (
    SELECT snapshot_id, id AS team_id, short_name AS team, ord AS team_ord FROM teams
), last_captures AS (
    SELECT * FROM snapshots SEMI JOIN fixtures USING (snapshot_id)
    QUALIFY row_number() OVER (PARTITION BY season_id ORDER BY captured_at DESC, snapshot_id DESC) = 1
), coming AS (
    SELECT snapshot_id, id AS next_gw FROM gameweeks WHERE is_next
    QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY ord, id) = 1
), roster AS (
    SELECT * EXCLUDE (id, team, ord), id AS player_id, team AS team_id FROM players
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, id ORDER BY ord DESC) = 1
), outings AS (
    SELECT DISTINCT * FROM appearances
), weekly_points AS (
    SELECT snapshot_id, player_id, gw, coalesce(sum(total_points), 0)::BIGINT AS points FROM outings GROUP BY ALL
), last_fetches AS (
    SELECT *, coalesce(points, 0)::BIGINT - coalesce(transfers_cost, 0) AS net_points FROM manager_gameweeks
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, manager_id, gw ORDER BY fetched_at DESC) = 1
), places AS (
    SELECT DISTINCT * FROM picks
), holdings AS (
    SELECT DISTINCT snapshot_id, gw, manager_id, player_id FROM picks
), squad_counts AS (
    SELECT snapshot_id, gw, count(DISTINCT manager_id) AS squads FROM picks GROUP BY ALL
)
