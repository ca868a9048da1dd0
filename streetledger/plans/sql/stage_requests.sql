SELECT
    sr_number, sr_type, status, created_date::DATE AS created_date, closed_date::DATE AS closed_date,
    {{rounded_days}} AS completion_days,
    sr_category, sr_subcategory, street_address, community_area AS area_number, latitude, longitude
FROM requests_raw JOIN sr_categories USING (sr_type)
WHERE status IN ('Open', 'Completed')
    AND sr_type <> 'Aircraft Noise Complaint'
    AND community_area IS NOT NULL
    AND coalesce(latitude, longitude) IS NOT NULL
