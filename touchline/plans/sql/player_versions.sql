WITH marked AS (
    SELECT *, (web_name, team_id, now_cost, status) IS DISTINCT FROM lag((web_name, team_id, now_cost, status))
                  OVER (PARTITION BY season_id, player_id ORDER BY captured_at, snapshot_id) AS begins
    FROM roster JOIN snapshots USING (snapshot_id)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY season_id, player_id ORDER BY captured_at, snapshot_id)
                  AS version
    FROM marked
)
SELECT season_id, player_id, version, web_name, team_id AS team, now_cost, status, min(captured_at) AS valid_from,
       lead(min(captured_at)) OVER (PARTITION BY season_id, player_id ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered GROUP BY season_id, player_id, version, web_name, team_id, now_cost, status
