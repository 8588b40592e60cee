WITH rated AS (
    SELECT if(was_home, 'H', 'A') AS side, coalesce(difficulty::VARCHAR, 'unknown') AS rating, letter, earned, gf, ga
    FROM outcomes SEMI JOIN last_captures USING (snapshot_id) WHERE gf + ga IS NOT NULL
)
SELECT coalesce(side, 'all') AS venue, coalesce(rating, 'all') AS difficulty, count(*) AS sides,
       count(*) FILTER (letter = 'W') AS wins, count(*) FILTER (letter = 'D') AS draws,
       count(*) FILTER (letter = 'L') AS losses, avg(earned) AS points_per_match, avg(gf) AS mean_goals,
       avg((ga = 0)::INT) AS clean_sheet_share
FROM rated GROUP BY CUBE (side, rating) HAVING count(*) > 0
