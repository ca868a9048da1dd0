WITH
checks (check_name) AS (
    VALUES ('area_not_in_dimension'), ('pair_not_in_catalogue'), ('status_mismatch'), ('negative_completion'),
        ('open_and_completed'), ('repeated_group')
),
failures (check_name, sr_number) AS (
    SELECT 'area_not_in_dimension', sr_number
    FROM request_history ANTI JOIN ({{build_area_dimension}}) USING (area_number)
    UNION ALL
    SELECT 'pair_not_in_catalogue', sr_number
    FROM request_history AS h ANTI JOIN sr_categories AS c
        ON h.sr_type = c.sr_type
        AND h.sr_category IS NOT DISTINCT FROM c.sr_category
        AND h.sr_subcategory IS NOT DISTINCT FROM c.sr_subcategory
    UNION ALL
    SELECT 'status_mismatch', sr_number FROM request_history
    WHERE NOT (status = 'Open' AND completion_days IS NULL OR status = 'Completed' AND completion_days IS NOT NULL)
    UNION ALL
    SELECT 'negative_completion', sr_number FROM request_history WHERE completion_days < 0
    UNION ALL
    SELECT 'open_and_completed', sr_number FROM request_history
    WHERE sr_number IN (SELECT sr_number FROM request_history WHERE status = 'Open')
        AND sr_number IN (SELECT sr_number FROM request_history WHERE status = 'Completed')
    UNION ALL
    SELECT 'repeated_group', sr_number FROM request_history
    QUALIFY count(*) OVER (
        PARTITION BY latitude, longitude, created_date, sr_category, sr_subcategory, sr_type, status
    ) > 1
)
SELECT check_name, count(sr_number) AS failing_rows, count(DISTINCT sr_number) AS failing_requests
FROM checks LEFT JOIN failures USING (check_name)
GROUP BY ALL
