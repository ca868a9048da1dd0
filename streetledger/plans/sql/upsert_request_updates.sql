SELECT * FROM (SELECT * FROM requests_raw UNION ALL BY NAME SELECT * FROM request_updates)
QUALIFY row_number() OVER (
    PARTITION BY sr_number ORDER BY last_modified_date DESC NULLS LAST, fetched_at DESC NULLS LAST, {{least_row}}
) = 1
