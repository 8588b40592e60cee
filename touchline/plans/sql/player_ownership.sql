SELECT snapshot_id, gw, player_id, squads, count(DISTINCT manager_id) AS owners,
       count(DISTINCT manager_id) FILTER (slot <= 11) AS starters,
       count(DISTINCT manager_id) FILTER (is_captain) AS captains,
       owners / squads AS ownership, coalesce(sum(multiplier), 0) / squads AS effective_ownership
FROM places JOIN squad_counts USING (snapshot_id, gw)
GROUP BY snapshot_id, gw, player_id, squads
