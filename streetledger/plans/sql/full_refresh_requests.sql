WITH paired AS (
    SELECT *, completion_days IS NULL AS is_open
    FROM ({{clean_request_details_calendar}}) JOIN sr_categories USING (sr_type)
    WHERE sr_category IS NOT NULL AND sr_subcategory IS NOT NULL
)
SELECT
    sr_number, sr_type, CASE WHEN is_open THEN 'Open' ELSE 'Completed' END AS status, created_date,
    completion_days::DOUBLE AS completion_days, closed_date,
    CASE WHEN is_open THEN DATE '2025-11-02' - created_date END AS open_days,
    sr_category, sr_subcategory,
    CASE
        WHEN is_open THEN (min((sr_number, street_address)) FILTER (street_address IS NOT NULL) OVER issue)[2]
        ELSE street_address
    END AS street_address,
    CASE
        WHEN is_open THEN (min((sr_number, area_number)) FILTER (area_number IS NOT NULL) OVER issue)[2]
        ELSE area_number
    END AS area_number,
    latitude, longitude
FROM paired
WINDOW issue AS (PARTITION BY latitude, longitude, created_date, sr_category, sr_subcategory, sr_type, is_open)
QUALIFY row_number() OVER (
    issue ORDER BY paired.completion_days DESC, sr_number, paired.area_number, paired.street_address
) = 1
