WITH RECURSIVE roots AS (
    SELECT kind, '' AS path, doc::JSON AS value FROM checked
    WHERE reason IS NULL AND kind <> 'other' AND json_type(doc) = if(kind = 'fixtures', 'ARRAY', 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, endpoint ORDER BY attempt) = 1
), reached AS (
    FROM roots
    UNION ALL
    SELECT kind,
           path || '/' || coalesce(replace(replace(unnest(json_keys(value)), '~', '~0'), '/', '~1'), '~*'),
           unnest(if(json_type(value) = 'OBJECT', json_extract(value, '$.*'), json_extract(value, '$[*]')))
    FROM reached WHERE json_type(value) IN ('OBJECT', 'ARRAY')
), typed AS (
    SELECT kind, path, value,
           CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                WHEN json_type(value) = 'OBJECT' THEN 'struct'
                WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE nullif(lower(json_type(value)), 'null') END AS type_name
    FROM reached
), measured AS (
    SELECT *, CASE type_name WHEN 'number' THEN (value ->> '$')::DOUBLE
                             WHEN 'boolean' THEN (value ->> '$')::BOOLEAN::INT
                             WHEN 'array' THEN json_array_length(value)
                             WHEN 'string' THEN length(value ->> '$') END AS measure
    FROM typed
), paths AS (
    SELECT kind, path,
           CASE WHEN count(DISTINCT type_name) > 1 THEN 'mixed'
                WHEN min(type_name) IS DISTINCT FROM 'number' THEN coalesce(min(type_name), 'null')
                WHEN bool_and(measure = floor(measure) AND TRY_CAST(value ->> '$' AS BIGINT) IS NOT NULL)
                    FILTER (type_name = 'number') THEN 'bigint'
                ELSE 'double' END AS data_type,
           count(type_name) AS value_count, avg(measure) AS mean
    FROM measured GROUP BY kind, path
)
SELECT kind, path, data_type, value_count, if(data_type <> 'mixed', mean, NULL) AS mean_value
FROM paths below
WHERE NOT EXISTS (
    FROM paths above
    WHERE above.kind = below.kind AND above.data_type = 'mixed' AND starts_with(below.path, above.path || '/')
)
