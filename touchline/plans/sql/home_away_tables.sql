WITH tallies AS (
    SELECT snapshot_id, if(was_home, 'H', 'A') AS venue, team_id, team, team_ord, count(letter) AS gp,
           count(*) FILTER (letter = 'W') AS w, count(*) FILTER (letter = 'D') AS d,
           count(*) FILTER (letter = 'L') AS l, coalesce(sum(o.gf), 0)::BIGINT AS gf,
           coalesce(sum(o.ga), 0)::BIGINT AS ga, coalesce(sum(earned), 0)::BIGINT AS pts
    FROM (SELECT *, unnest([true, false]) AS was_home FROM clubs)
    LEFT JOIN outcomes o USING (snapshot_id, team_id, was_home)
    GROUP BY ALL
)
SELECT * EXCLUDE (team_ord),
       row_number() OVER (PARTITION BY snapshot_id, venue ORDER BY pts DESC, gf - ga DESC, team_ord, team_id)
           AS position
FROM tallies
