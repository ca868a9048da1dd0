WITH
requests AS (SELECT side, sr_number, max(completion_days) AS d FROM ({{history_with_sides}}) GROUP BY ALL),
sides AS (
    SELECT side, count(*) AS request_count, count(d) AS completed_count, avg(d) AS avg_days, max(d) AS max_days
    FROM requests
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN side IS NOT NULL AND avg_days IS NOT NULL THEN (
        SELECT 1 + count(*) FROM sides AS other
        WHERE other.side IS NOT NULL AND round(other.avg_days, 6) > round(sides.avg_days, 6)
    )::INT END AS slow_rank
FROM sides
