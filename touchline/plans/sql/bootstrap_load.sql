SELECT snapshot_id, section, ord,
       TRY_CAST(item ->> 'id' AS BIGINT) AS id,
       TRY_CAST(item ->> 'team' AS BIGINT) AS team,
       CASE WHEN json_type(item, 'web_name') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'web_name' END AS web_name,
       CASE WHEN json_type(item, 'first_name') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'first_name' END AS first_name,
       CASE WHEN json_type(item, 'second_name') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'second_name' END AS second_name,
       TRY_CAST(item ->> 'element_type' AS INT) AS element_type,
       TRY_CAST(item ->> 'now_cost' AS INT) AS now_cost,
       CASE WHEN json_type(item, 'short_name') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'short_name' END AS short_name,
       TRY_CAST(item ->> 'is_next' AS BOOLEAN) AS is_next,
       CASE WHEN json_type(item, 'deadline_time') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'deadline_time' END AS deadline_time,
       CASE WHEN json_type(item, 'singular_name') NOT IN ('ARRAY', 'OBJECT') THEN item ->> 'singular_name' END AS singular_name
FROM items WHERE kind = 'bootstrap'
