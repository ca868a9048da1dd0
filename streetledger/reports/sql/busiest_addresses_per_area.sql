SELECT
    area_number,
    (row_number() OVER (PARTITION BY area_number ORDER BY count(DISTINCT sr_number) DESC, address))::INT
        AS address_rank,
    address, count(DISTINCT sr_number) AS request_count, count(DISTINCT sr_type) AS type_count,
    min(created_date) AS first_day, max(created_date) AS last_day
FROM (SELECT *, {{normal_address(street_address)}} AS address FROM request_history)
WHERE area_number IS NOT NULL AND address IS NOT NULL
GROUP BY area_number, address
QUALIFY address_rank <= 10
