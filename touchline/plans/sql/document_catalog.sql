WITH RECURSIVE roots AS (
    SELECT snapshot_id, endpoint, kind, path_id, '' AS path, doc::JSON AS value FROM parsed WHERE doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, endpoint ORDER BY attempt) = 1
), reached AS (
    FROM roots
    UNION ALL
    SELECT snapshot_id, endpoint, kind, path_id,
           path || '/' || replace(replace(unnest(json_keys(value)), '~', '~0'), '/', '~1'),
           unnest(json_extract(value, '$.*'))
    FROM reached WHERE json_type(value) = 'OBJECT'
), typed AS (
    SELECT *, CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                   WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE coalesce(lower(json_type(value)), 'null') END AS type_name
    FROM reached
)
SELECT snapshot_id, endpoint, path,
       CASE WHEN kind = 'summary' THEN path_id END AS player_id,
       CASE WHEN kind IN ('profile', 'history', 'picks') THEN path_id END AS manager_id,
       CASE WHEN kind = 'picks' THEN split_part(endpoint, '/', 4)::BIGINT END AS gw,
       type_name AS json_type,
       CASE WHEN type_name IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       CASE WHEN type_name = 'number' THEN (value ->> '$')::DOUBLE END AS number_value,
       CASE type_name WHEN 'array' THEN json_array_length(value)::BIGINT
                      WHEN 'object' THEN len(json_keys(value)) END AS entries
FROM typed
