SELECT snapshot_id, ord, was_home, event, team_id, opponent_id, finished, gf, ga, difficulty FROM sides
