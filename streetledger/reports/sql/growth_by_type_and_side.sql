WITH counts AS (
    SELECT
        sr_type, side, count(DISTINCT sr_number) FILTER (year_number = 2023) AS base_count,
        count(DISTINCT sr_number) FILTER (year_number = 2024) AS next_count
    FROM ({{history_with_sides}})
    WHERE year_number IN (2023, 2024)
    GROUP BY ALL
)
SELECT
    *, next_count / nullif(base_count, 0) AS growth_factor,
    sum(next_count) OVER city / nullif(sum(base_count) OVER city, 0) AS city_growth_factor,
    (next_count - base_count) / nullif(sum(next_count - base_count) OVER city, 0) AS increase_share
FROM counts
WINDOW city AS (PARTITION BY sr_type)
