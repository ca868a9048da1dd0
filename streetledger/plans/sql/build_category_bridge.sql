WITH
requests AS (
    SELECT * EXCLUDE (sr_category, sr_subcategory) FROM request_history
    QUALIFY row_number() OVER (
        PARTITION BY sr_number
        ORDER BY completion_days DESC, sr_type, status, created_date, closed_date, open_days, street_address,
            area_number, latitude, longitude
    ) = 1
),
bridge AS (SELECT DISTINCT sr_number, sr_category, sr_subcategory FROM request_history)
SELECT
    sr_number, sr_type, status, created_date, completion_days, closed_date, open_days, sr_category, sr_subcategory,
    street_address, area_number, latitude, longitude,
    count(*) OVER (PARTITION BY sr_number) AS pair_count, 1 / pair_count AS weight
FROM bridge JOIN requests USING (sr_number)
