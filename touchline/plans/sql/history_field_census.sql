WITH records AS (
    SELECT snapshot_id, item, count(*) OVER (PARTITION BY snapshot_id) AS all_records
    FROM items WHERE section = 'history' AND json_type(item) = 'OBJECT'
), fields AS (
    SELECT snapshot_id, all_records, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS found
    FROM records
), named AS (
    SELECT *, CASE WHEN found = 'VARCHAR' THEN 'string'
                   WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE nullif(lower(found), 'null') END AS type_name
    FROM fields
)
SELECT snapshot_id, field, count(*) AS present, count(*) - count(type_name) AS null_values,
       all_records - count(*) AS absent,
       coalesce(string_agg(DISTINCT type_name, ',' ORDER BY type_name), '') AS json_types
FROM named GROUP BY snapshot_id, field, all_records
