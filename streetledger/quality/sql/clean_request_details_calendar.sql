SELECT
    sr_number, sr_type, sr_short_code, owner_department, status, origin, created_date::DATE AS created_date,
    last_modified_date::DATE AS last_modified_date, closed_date::DATE AS closed_date,
    closed_date::DATE - created_date::DATE AS completion_days,
    {{title_case_letters(street_address)}} AS street_address, street_direction,
    {{title_case_letters(street_name)}} AS street_name, {{title_case_letters(street_type)}} AS street_type,
    community_area AS area_number, created_hour,
    -- 2000-01-01 was a Saturday, so adding 1 gives a Sunday.
    CASE WHEN created_day_of_week BETWEEN 1 AND 7 THEN dayname(DATE '2000-01-01' + created_day_of_week) END
        AS created_day_of_week,
    created_month, latitude, longitude
FROM requests_raw SEMI JOIN sr_categories USING (sr_type)
WHERE status IN ('Open', 'Completed')
    AND latitude IS NOT NULL
    AND longitude IS NOT NULL
    AND sr_type <> 'Aircraft Noise Complaint'
