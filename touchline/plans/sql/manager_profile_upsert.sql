WITH records AS (
    SELECT *, to_json([squad_name, country])::VARCHAR AS state
    FROM (SELECT snapshot_id, manager_id, squad_name, country, false AS fetched FROM managers
          UNION ALL
          SELECT snapshot_id, path_id, doc ->> 'squad_name', doc ->> 'country', true
          FROM first_usable WHERE kind = 'profile' AND (doc ->> 'id') IS NOT NULL)
    JOIN snapshots USING (snapshot_id)
    QUALIFY row_number() OVER (PARTITION BY fetched, manager_id ORDER BY captured_at DESC, snapshot_id DESC) = 1
)
SELECT manager_id, snapshot_id, squad_name, country,
       CASE WHEN NOT fetched THEN 'kept'
            WHEN lead(state) OVER newest IS NULL THEN 'inserted'
            WHEN lead(state) OVER newest = state THEN 'confirmed' ELSE 'updated' END AS action
FROM records
WINDOW newest AS (PARTITION BY manager_id ORDER BY captured_at DESC, fetched)
QUALIFY row_number() OVER newest = 1
