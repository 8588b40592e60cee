WITH ranked AS (
    SELECT snapshot_id, gw, player_id, element_type, points,
           row_number() OVER (PARTITION BY snapshot_id, gw, element_type ORDER BY points DESC, player_id) AS place
    FROM weekly_points JOIN roster USING (snapshot_id, player_id) WHERE element_type BETWEEN 1 AND 4
), chosen AS (
    SELECT * FROM ranked WHERE place <= [1, 3, 2, 1][element_type]
    UNION ALL
    SELECT * FROM ranked WHERE place > [1, 3, 2, 1][element_type] AND place <= [1, 5, 5, 3][element_type]
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, gw ORDER BY points DESC, player_id) <= 4
)
SELECT * EXCLUDE (place), (sum(points) OVER eleven)::BIGINT AS eleven_points
FROM chosen WINDOW eleven AS (PARTITION BY snapshot_id, gw)
QUALIFY count(*) OVER eleven = 11
