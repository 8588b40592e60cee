WITH weeks AS (
    SELECT snapshot_id, player_id, w.gw, points, coalesce(sum(total_points), 0)::BIGINT AS season_points,
           avg(total_points) FILTER (a.gw >= w.gw - 3) AS form,
           arg_max(a.price, ord) FILTER (a.gw = w.gw AND a.price IS NOT NULL) AS price,
           arg_max(a.price, (a.gw, ord)) FILTER (a.gw < w.gw AND a.price IS NOT NULL) AS previous_price
    FROM weekly_points w JOIN outings a USING (snapshot_id, player_id) WHERE a.gw <= w.gw GROUP BY ALL
)
SELECT * EXCLUDE (previous_price), price::BIGINT - previous_price AS price_change FROM weeks
