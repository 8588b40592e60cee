WITH tallies AS (
    SELECT competition_id, season_id, team_id, team, team_ord, count(earned) AS played,
           coalesce(sum(earned), 0) AS points, coalesce(sum(margin), 0) AS difference
    FROM clubs JOIN last_captures USING (snapshot_id) LEFT JOIN outcomes USING (snapshot_id, team_id) GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY season_id ORDER BY points DESC, difference DESC, team_ord, team_id)
                  AS position
    FROM tallies
)
SELECT competition_id, team, count(DISTINCT season_id) AS seasons, sum(played)::BIGINT AS gp,
       sum(points)::BIGINT AS pts, sum(difference)::BIGINT AS gd, min(position) AS best_position,
       rank() OVER (PARTITION BY competition_id ORDER BY pts DESC, gd DESC) AS all_time_rank
FROM placed GROUP BY competition_id, team
