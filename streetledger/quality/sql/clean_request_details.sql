SELECT
    sr_number, sr_type, sr_short_code, owner_department, status, origin, created_date, last_modified_date,
    closed_date, {{elapsed_seconds}} AS completion_seconds, street_address, street_direction,
    {{title_case_words(street_name)}} AS street_name, {{title_case_words(street_type)}} AS street_type,
    community_area AS area_number, created_hour, dayname(created_date) AS created_day_of_week, created_month,
    latitude, longitude, {{rounded_days}} AS completion_days
FROM requests_raw SEMI JOIN sr_categories USING (sr_type)
WHERE status IN ('Open', 'Completed')
    AND coalesce(latitude, longitude) IS NOT NULL
    AND sr_type <> 'Aircraft Noise Complaint'
