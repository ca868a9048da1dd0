WITH requests AS (
    SELECT
        grouping(year_number, side, sr_category, status)::INT AS totalled, year_number, side, sr_category, status,
        max(completion_days) AS d
    FROM ({{history_with_sides}})
    GROUP BY sr_number, CUBE (year_number, side, sr_category, status)
)
SELECT
    totalled, year_number, side, sr_category, status, count(*) AS request_count, count(d) AS completed_count,
    avg(d) AS avg_days
FROM requests
GROUP BY ALL
