SELECT snapshot_id, ord, was_home, event, team_id, opponent_id, gf, ga,
       letter = 'W' AS win, letter = 'D' AS draw, letter = 'L' AS loss
FROM outcomes
