WITH latest AS (
    SELECT season_id, snapshot_id, ord, team_id, was_home FROM sides JOIN snapshots USING (snapshot_id)
    QUALIFY rank() OVER (PARTITION BY season_id, id ORDER BY captured_at DESC, snapshot_id DESC, ord DESC) = 1
)
SELECT season_id, team_id, count(letter) AS gp, count(*) FILTER (letter = 'W') AS w,
       count(*) FILTER (letter = 'D') AS d, count(*) FILTER (letter = 'L') AS l,
       coalesce(sum(margin), 0)::BIGINT AS gd, coalesce(sum(earned), 0)::BIGINT AS pts,
       rank() OVER (PARTITION BY season_id ORDER BY pts DESC, gd DESC) AS position
FROM latest LEFT JOIN outcomes USING (snapshot_id, ord, team_id, was_home)
GROUP BY season_id, team_id
