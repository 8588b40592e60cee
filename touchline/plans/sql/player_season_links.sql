WITH captures AS (
    SELECT * FROM snapshots SEMI JOIN players USING (snapshot_id)
    QUALIFY row_number() OVER (PARTITION BY season_id ORDER BY captured_at DESC, snapshot_id DESC) = 1
), people AS (
    SELECT season_id, player_id, competition_id, start_year,
           trim(regexp_replace(lower(strip_accents(first_name || ' ' || second_name)), '[\s\p{Z}]+', ' ', 'g')) AS name
    FROM roster JOIN captures USING (snapshot_id)
), matches AS (
    -- levenshtein counts bytes, so it only narrows the pairs; characters are then compared.
    SELECT a.season_id, a.player_id, b.season_id AS previous_season_id, b.player_id AS previous_player_id,
           (a.name <> b.name)::INT AS distance
    FROM people a JOIN people b ON a.competition_id = b.competition_id AND a.start_year = b.start_year + 1
    WHERE CASE WHEN levenshtein(a.name, b.name) <= 4 THEN list_bool_or([
              a.name[:i] = b.name[:i] AND (a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:])
                                           OR a.name[i + 1:] = b.name[i + 2:])
              FOR i IN range(length(a.name) + 1)]) END
), nearest AS (
    SELECT *, count(*) OVER (PARTITION BY season_id, player_id, distance) AS tied FROM matches
    QUALIFY row_number() OVER (PARTITION BY season_id, player_id
                               ORDER BY distance, previous_season_id, previous_player_id) = 1
)
SELECT season_id, player_id, previous_season_id, previous_player_id, distance, coalesce(tied, 0) AS candidates
FROM people LEFT JOIN nearest USING (season_id, player_id)
