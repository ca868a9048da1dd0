WITH requests AS (
    SELECT
        first(sr_type ORDER BY last_modified_date, sr_type) AS first_type,
        first(sr_type ORDER BY last_modified_date DESC, sr_type) AS latest_type
    FROM (SELECT * FROM requests_raw UNION ALL BY NAME SELECT * FROM request_updates)
    WHERE sr_type IS NOT NULL AND last_modified_date IS NOT NULL
    GROUP BY sr_number
)
SELECT
    first_type, latest_type, count(*) AS request_count,
    request_count / sum(request_count) OVER (PARTITION BY first_type) AS first_type_share
FROM requests
GROUP BY first_type, latest_type
QUALIFY first_type <> latest_type
