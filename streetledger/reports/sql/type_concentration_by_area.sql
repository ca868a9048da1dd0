WITH counts AS (
    SELECT
        area_number, sr_type, count(DISTINCT sr_number) AS request_count,
        sum(request_count) OVER (PARTITION BY area_number) * sum(request_count) OVER (PARTITION BY sr_type) AS margins,
        sum(request_count) OVER () AS total
    FROM request_history
    WHERE area_number IS NOT NULL
    GROUP BY area_number, sr_type
)
SELECT
    area_number, sr_type, request_count, margins / total AS expected_count,
    request_count / expected_count AS concentration,
    request_count >= 10 AND request_count * total >= 2 * margins AS is_notable
FROM counts
