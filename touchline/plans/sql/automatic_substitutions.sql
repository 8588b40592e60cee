WITH RECURSIVE squads AS (
    SELECT snapshot_id, manager_id, gw, list(player_id ORDER BY slot) AS ids, list(element_type ORDER BY slot) AS kinds,
           list(coalesce(on_pitch, false) ORDER BY slot) AS played
    FROM places LEFT JOIN roster USING (snapshot_id, player_id)
    LEFT JOIN (SELECT snapshot_id, player_id, gw, bool_or(minutes_played > 0) AS on_pitch FROM outings GROUP BY ALL)
        USING (snapshot_id, player_id, gw)
    GROUP BY ALL
    HAVING list(slot ORDER BY slot) = range(1, 16)
       AND count(DISTINCT player_id) FILTER (element_type BETWEEN 1 AND 4) = 15
), steps AS (
    SELECT *, 11 AS slot_in, range(1, 12) AS eleven, NULL::BIGINT AS slot_out FROM squads
    UNION ALL
    SELECT *, list_min([
        s FOR s IN eleven IF NOT played[s] AND played[slot_in] AND (kinds[s] = kinds[slot_in] OR (
            kinds[s] > 1 AND kinds[slot_in] > 1
            AND len([x FOR x IN eleven || [slot_in] IF x <> s AND kinds[x] = 2]) >= 3
            AND len([x FOR x IN eleven || [slot_in] IF x <> s AND kinds[x] = 3]) >= 2
            AND len([x FOR x IN eleven || [slot_in] IF x <> s AND kinds[x] = 4]) >= 1))])
    FROM (SELECT * EXCLUDE (slot_out)
                   REPLACE (p.slot_in + 1 AS slot_in, [if(e = slot_out, p.slot_in, e) FOR e IN p.eleven] AS eleven)
          FROM steps p WHERE p.slot_in < 15)
)
SELECT snapshot_id, manager_id, gw, slot_in, ids[slot_in] AS player_in, slot_out::INT AS slot_out,
       ids[slot_out] AS player_out
FROM steps WHERE slot_out IS NOT NULL
