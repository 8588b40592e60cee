WITH RECURSIVE memberships AS (
    SELECT DISTINCT snapshot_id, manager_id, league.id AS league_id
    FROM (SELECT snapshot_id, manager_id, unnest(leagues) AS league FROM managers)
    WHERE league.league_type = 'private'
), reach AS (
    SELECT snapshot_id, manager_id, manager_id AS other FROM managers
    UNION
    SELECT r.snapshot_id, r.manager_id, b.manager_id
    FROM reach r JOIN memberships a ON a.snapshot_id = r.snapshot_id AND a.manager_id = r.other
    JOIN memberships b ON b.snapshot_id = a.snapshot_id AND b.league_id = a.league_id
)
SELECT snapshot_id, manager_id, min(other) AS community_id, count(DISTINCT other) AS community_size
FROM reach GROUP BY ALL
