WITH counts AS (
    SELECT snapshot_id,
           (SELECT count(DISTINCT a.short_name) FROM teams a JOIN teams b USING (snapshot_id, short_name)
            WHERE a.snapshot_id = s.snapshot_id AND a.id <> b.id) AS shared_names,
           (SELECT count(DISTINCT a.id) FROM players a JOIN players b USING (snapshot_id, id)
            WHERE a.snapshot_id = s.snapshot_id AND a.ord <> b.ord) AS repeated_players,
           (SELECT count(DISTINCT a.id) FROM fixtures a JOIN fixtures b USING (snapshot_id, id)
            WHERE a.snapshot_id = s.snapshot_id AND a.ord <> b.ord) AS repeated_fixtures,
           (SELECT count(*) FROM players p ANTI JOIN teams t ON t.snapshot_id = p.snapshot_id AND t.id = p.team
            WHERE p.snapshot_id = s.snapshot_id) AS teamless_players,
           (SELECT count(DISTINCT ord) FROM sides f ANTI JOIN clubs USING (snapshot_id, team_id)
            WHERE f.snapshot_id = s.snapshot_id) AS unknown_team_fixtures,
           (SELECT count(*) FROM fixtures f
            WHERE f.snapshot_id = s.snapshot_id AND finished AND team_h_score + team_a_score IS NULL)
               AS scoreless_results,
           (SELECT count(*) FROM clubs c ANTI JOIN sides USING (snapshot_id, team_id)
            WHERE c.snapshot_id = s.snapshot_id) AS idle_teams,
           (SELECT count(*) FROM gameweeks g WHERE g.snapshot_id = s.snapshot_id AND is_next) AS next_flags
    FROM (SELECT snapshot_id FROM teams UNION SELECT snapshot_id FROM players
          UNION SELECT snapshot_id FROM gameweeks UNION SELECT snapshot_id FROM fixtures) s
)
SELECT *, next_flags <= 1 AND shared_names + repeated_players + repeated_fixtures + teamless_players
          + unknown_team_fixtures + scoreless_results + idle_teams = 0 AS passed
FROM counts
