WITH
states AS (
    SELECT sr_number, last_modified_date AS valid_from, status, sr_type, community_area
    FROM (SELECT * FROM requests_raw UNION ALL BY NAME SELECT * FROM request_updates)
    WHERE last_modified_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sr_number, last_modified_date ORDER BY status, sr_type, community_area) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY (status, sr_type, community_area)
        IS DISTINCT FROM lag((status, sr_type, community_area)) OVER (PARTITION BY sr_number ORDER BY valid_from)
)
SELECT
    sr_number, (row_number() OVER request)::INT AS version_no, status, sr_type, community_area, valid_from,
    lead(valid_from) OVER request AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW request AS (PARTITION BY sr_number ORDER BY valid_from)
