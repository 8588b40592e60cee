SELECT snapshot_id, TRY_CAST(item ->> 'id' AS BIGINT) AS gw FROM fetched_next
