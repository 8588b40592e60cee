WITH tallies AS (
    SELECT t.snapshot_id, t.id, t.ord, t.short_name AS team, count(s.ord) AS gp,
           count(*) FILTER (s.gf > s.ga) AS w, count(*) FILTER (s.gf = s.ga) AS d,
           coalesce(sum(s.gf), 0)::BIGINT AS gf, coalesce(sum(s.ga), 0)::BIGINT AS ga
    FROM league_teams t LEFT JOIN fetched_sides s ON s.snapshot_id = t.snapshot_id AND s.team_id = t.id AND s.finished
    WHERE t.id IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_id, row_number() OVER (PARTITION BY snapshot_id ORDER BY 3 * w + d DESC, gf - ga DESC, ord) AS position,
       id, gp, w, d, gp - w - d AS l, gf, ga, gf - ga AS gd, 3 * w + d AS pts, team
FROM tallies
