WITH eligible AS (
    SELECT snapshot_id, element_type, player_id, web_name, now_cost, coalesce(sum(total_points), 0)::BIGINT AS points
    FROM outings JOIN roster USING (snapshot_id, player_id)
    WHERE element_type IS NOT NULL AND now_cost > 0
    GROUP BY ALL HAVING sum(minutes_played) >= 270
)
SELECT snapshot_id, element_type,
       row_number() OVER (PARTITION BY snapshot_id, element_type
                          ORDER BY points / now_cost DESC, points DESC, player_id) AS value_rank,
       player_id, web_name AS name, now_cost, points, 10 * points / now_cost AS points_per_unit
FROM eligible QUALIFY value_rank <= 10
