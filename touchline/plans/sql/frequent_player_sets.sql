WITH RECURSIVE owned AS (
    SELECT snapshot_id, gw, player_id, squads AS field, list(manager_id) AS holders
    FROM holdings JOIN (FROM squad_counts QUALIFY gw = max(gw) OVER (PARTITION BY snapshot_id)) USING (snapshot_id, gw)
    GROUP BY ALL
), grown AS (
    SELECT snapshot_id, gw, field, [player_id] AS ids, holders FROM owned
    UNION ALL
    SELECT g.snapshot_id, g.gw, g.field, ids || [player_id], list_intersect(g.holders, o.holders) AS shared
    FROM grown g JOIN owned o ON o.snapshot_id = g.snapshot_id AND player_id > ids[-1]
    WHERE len(shared) >= 6 AND 20 * len(shared) >= g.field
)
SELECT snapshot_id, array_to_string(ids, ',') AS player_ids, gw, len(ids)::INT AS set_size, len(holders) AS squads,
       len(holders) / field AS support
FROM grown WHERE len(ids) > 1
