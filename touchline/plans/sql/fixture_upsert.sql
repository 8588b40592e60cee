WITH records AS (
    SELECT *, (event, kickoff_time, team_h, team_a, team_h_score, team_a_score, finished)::VARCHAR AS state
    FROM (SELECT *, false AS fetched FROM fixtures
          UNION ALL BY NAME
          SELECT *, true AS fetched FROM fetched_fixtures WHERE id IS NOT NULL)
    JOIN snapshots USING (snapshot_id)
    QUALIFY row_number() OVER (PARTITION BY fetched, season_id, id
                               ORDER BY captured_at DESC, snapshot_id DESC, ord DESC) = 1
)
SELECT season_id, id, snapshot_id, event, kickoff_time, team_h, team_a, team_h_score, team_a_score, finished,
       CASE WHEN NOT fetched THEN 'kept'
            WHEN lead(state) OVER newest IS NULL THEN 'inserted'
            WHEN lead(state) OVER newest = state THEN 'confirmed' ELSE 'updated' END AS action
FROM records
WINDOW newest AS (PARTITION BY season_id, id ORDER BY captured_at DESC, fetched)
QUALIFY row_number() OVER newest = 1
