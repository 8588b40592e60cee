WITH described AS (
    SELECT k.*, p.player_id IS NOT NULL AS known, element_type,
           count(DISTINCT k.player_id) FILTER (team_id IS NOT NULL)
               OVER (PARTITION BY k.snapshot_id, manager_id, gw, team_id) AS from_team
    FROM places k LEFT JOIN roster p ON p.snapshot_id = k.snapshot_id AND p.player_id = k.player_id
), verdicts AS (
    SELECT snapshot_id, manager_id, gw, unnest([
        if(list(slot ORDER BY slot) <> range(1, 16), 'size', NULL),
        if(count(DISTINCT player_id) < count(*), 'repeated_player', NULL),
        if(NOT bool_and(known), 'unknown_player', NULL),
        if(count(*) FILTER (is_captain) <> 1 OR count(*) FILTER (is_vice_captain) <> 1
           OR count(*) FILTER (is_captain AND is_vice_captain) > 0, 'captain', NULL),
        if(max(from_team) > 3, 'team_limit', NULL),
        if(count(*) = 15 AND count(element_type) = 15
           AND list(element_type ORDER BY element_type) <> [1, 1, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 4, 4, 4],
           'positions', NULL)]) AS rule
    FROM described GROUP BY snapshot_id, manager_id, gw
)
SELECT * FROM verdicts WHERE rule IS NOT NULL
