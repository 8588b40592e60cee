WITH RECURSIVE met AS MATERIALIZED (
    SELECT c.snapshot_id, c.team_id, opponent_id, sign(margin) AS result
    FROM clubs c LEFT JOIN (
        SELECT s.* FROM outcomes s JOIN clubs o ON o.snapshot_id = s.snapshot_id AND o.team_id = s.opponent_id
        WHERE gf + ga IS NOT NULL AND s.team_id <> s.opponent_id
    ) USING (snapshot_id, team_id)
), passes AS (
    -- The equation is applied until a snapshot's ratings stop moving.
    SELECT snapshot_id, team_id, 0::BIGINT AS matches, 0.5::DOUBLE AS rating, NULL::DOUBLE AS schedule_strength,
           1::DOUBLE AS moved
    FROM clubs
    UNION ALL
    SELECT m.snapshot_id, m.team_id, count(o.rating),
           (1 + coalesce(sum(result / 2 + o.rating), 0)) / (2 + count(o.rating)) AS updated, avg(o.rating),
           max(abs(updated - own.rating)) OVER (PARTITION BY m.snapshot_id)
    FROM met m JOIN passes own USING (snapshot_id, team_id)
    LEFT JOIN passes o ON o.snapshot_id = m.snapshot_id AND o.team_id = m.opponent_id
    WHERE own.moved > 1e-13
    GROUP BY m.snapshot_id, m.team_id, own.rating
)
SELECT * EXCLUDE (moved) FROM passes WHERE moved <= 1e-13
