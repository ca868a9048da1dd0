WITH
lines AS (SELECT *, {{csv_fields}} AS f FROM request_csv_lines),
headers AS (
    SELECT file_name, len(f) AS width, lower(trim(unnest(f))) AS name, generate_subscripts(f, 1) AS place
    FROM lines WHERE line_no = 1
),
files AS (
    SELECT file_name, width, list(name ORDER BY place) AS names, list(place ORDER BY place) AS places
    FROM headers WHERE name IN (SELECT column_name FROM (DESCRIBE requests_raw))
    GROUP BY file_name, width
    HAVING count(*) = count(DISTINCT name) AND list_has_all(names, ['sr_number', 'created_date'])
),
named AS (
    SELECT file_name, line_no, map(names, list_select(f, places)) AS field
    FROM lines JOIN files USING (file_name) WHERE line_no <> 1 AND len(f) = width
),
texts AS (
    SELECT
        file_name, line_no,
        field['sr_number'] AS sr_number, field['sr_type'] AS sr_type, field['sr_short_code'] AS sr_short_code,
        field['owner_department'] AS owner_department, field['status'] AS status, field['origin'] AS origin,
        field['created_date'] AS created_date, field['last_modified_date'] AS last_modified_date,
        field['closed_date'] AS closed_date, field['street_address'] AS street_address,
        field['street_direction'] AS street_direction, field['street_name'] AS street_name,
        field['street_type'] AS street_type, field['community_area'] AS community_area,
        field['created_hour'] AS created_hour, field['created_day_of_week'] AS created_day_of_week,
        field['created_month'] AS created_month, field['latitude'] AS latitude, field['longitude'] AS longitude
    FROM named
)
SELECT file_name, line_no, {{typed_request_columns}}
FROM (SELECT * FROM texts WHERE sr_number IS NOT NULL AND {{first_unreadable_column}} IS NULL)
