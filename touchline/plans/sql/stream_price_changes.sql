SELECT snapshot_id, player_id, season_id, captured_at AS changed_at, lag(now_cost) OVER in_time AS old_cost,
       now_cost AS new_cost, now_cost::BIGINT - first(now_cost) OVER in_time AS season_change
FROM roster JOIN snapshots USING (snapshot_id)
WHERE now_cost IS NOT NULL
WINDOW in_time AS (PARTITION BY season_id, player_id ORDER BY captured_at, snapshot_id)
QUALIFY old_cost <> new_cost
