WITH
records AS (SELECT unnest(records) AS r FROM ({{pages_with_records}})),
texts AS (
    SELECT
        r ->> 'sr_number' AS sr_number, r ->> 'sr_type' AS sr_type, r ->> 'sr_short_code' AS sr_short_code,
        r ->> 'owner_department' AS owner_department, r ->> 'status' AS status, r ->> 'origin' AS origin,
        r ->> 'created_date' AS created_date, r ->> 'last_modified_date' AS last_modified_date,
        r ->> 'closed_date' AS closed_date, r ->> 'street_address' AS street_address,
        r ->> 'street_direction' AS street_direction, r ->> 'street_name' AS street_name,
        r ->> 'street_type' AS street_type, r ->> 'community_area' AS community_area,
        r ->> 'created_hour' AS created_hour, r ->> 'created_day_of_week' AS created_day_of_week,
        r ->> 'created_month' AS created_month, r ->> 'latitude' AS latitude, r ->> 'longitude' AS longitude
    FROM records
),
filled AS (SELECT nullif(COLUMNS(*), '') FROM texts),
typed AS (SELECT {{typed_request_columns}} FROM filled)
SELECT * FROM typed WHERE created_date >= TIMESTAMP '2025-01-01'
