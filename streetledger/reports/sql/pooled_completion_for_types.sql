WITH requests AS (
    SELECT year_number, grouping(side) = 1 AS is_city, side, max(completion_days) AS d FROM ({{history_with_sides}})
    WHERE sr_type IN ('Fallen Branch Pickup', 'Hazardous Tree Report')
    GROUP BY year_number, sr_number, ROLLUP (side)
)
SELECT year_number, is_city, side, count(*) AS request_count, count(d) AS completed_count, avg(d) AS avg_days
FROM requests
GROUP BY ALL
