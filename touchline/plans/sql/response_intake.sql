SELECT snapshot_id, endpoint, kind, attempt, fetched_at, sha256(body) AS body_sha256
FROM parsed WHERE doc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_id, endpoint ORDER BY attempt) = 1
