WITH steps AS (
    SELECT snapshot_id, lag(snapshot_id) OVER (PARTITION BY season_id ORDER BY captured_at, snapshot_id) AS previous
    FROM snapshots SEMI JOIN fixtures USING (snapshot_id)
    QUALIFY previous IS NOT NULL
), states AS (
    SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY snapshot_id, id ORDER BY ord DESC) = 1
), compared AS (
    SELECT steps.*, id FROM steps JOIN states USING (snapshot_id)
    UNION
    SELECT steps.*, id FROM steps JOIN states ON states.snapshot_id = previous
), labelled AS (
    SELECT c.snapshot_id, c.id AS fixture_id,
           unnest(CASE WHEN a.id IS NULL THEN ['added'] WHEN b.id IS NULL THEN ['removed'] ELSE [
               if(b.event IS NULL AND a.event IS NOT NULL, 'postponed', NULL),
               if(b.event IS NOT NULL AND b.event IS DISTINCT FROM a.event, 'rescheduled', NULL),
               if(b.finished AND a.finished IS NOT TRUE, 'finished', NULL),
               if(a.finished AND b.finished AND (a.team_h_score IS DISTINCT FROM b.team_h_score
                  OR a.team_a_score IS DISTINCT FROM b.team_a_score), 'score_corrected', NULL)] END) AS change,
           c.previous AS previous_snapshot_id, a.event AS old_event, b.event AS new_event
    FROM compared c
    LEFT JOIN states a ON a.snapshot_id = c.previous AND a.id = c.id
    LEFT JOIN states b ON b.snapshot_id = c.snapshot_id AND b.id = c.id
)
SELECT * FROM labelled WHERE change IS NOT NULL
