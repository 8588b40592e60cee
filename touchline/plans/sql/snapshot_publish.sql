WITH lengths AS (
    SELECT snapshot_id,
           max(len(items)) FILTER (section = 'teams') AS team_count,
           max(len(items)) FILTER (section = 'elements') AS player_count,
           max(len(items)) FILTER (section = 'events') AS gameweek_count,
           max(len(items)) FILTER (section = 'matches') AS fixture_count
    FROM arrays GROUP BY ALL
), coverage AS (
    SELECT p.snapshot_id, sum(len(items)) AS matches, count(*) FILTER (items IS NULL) AS missing
    FROM fetched_players p
    LEFT JOIN arrays a ON a.snapshot_id = p.snapshot_id AND a.path_id = p.id AND a.section = 'history'
    GROUP BY ALL
)
SELECT snapshot_id, coalesce(team_count, 0) AS team_rows, coalesce(player_count, 0) AS player_rows,
       coalesce(gameweek_count, 0) AS gameweek_rows, coalesce(fixture_count, 0) AS fixture_rows,
       coalesce(matches, 0)::BIGINT AS history_rows, coalesce(missing, 0) AS missing_players,
       CASE WHEN team_count + player_count + gameweek_count + fixture_count IS NULL
                 OR snapshot_id NOT IN (FROM sound_team_lists) THEN 'refused'
            WHEN missing > 0 THEN 'partial' ELSE 'complete' END AS state
FROM (SELECT DISTINCT snapshot_id FROM payloads)
LEFT JOIN lengths USING (snapshot_id) LEFT JOIN coverage USING (snapshot_id)
