SELECT snapshot_id,
       TRY_CAST(regexp_replace(item ->> 'deadline_time', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ) AS deadline
FROM fetched_next
