WITH
sides AS (SELECT side, sum(population)::BIGINT AS population FROM area_population GROUP BY ALL),
requests AS (
    SELECT side, sr_number, max(completion_days) AS d
    FROM ({{replace_history_tail}}) JOIN area_population USING (area_number)
    GROUP BY ALL
)
SELECT
    side, population, count(sr_number) AS request_count, count(sr_number) - count(d) AS open_count,
    request_count * 10000 / nullif(population, 0) AS per_10000, avg(d) AS avg_days
FROM sides LEFT JOIN requests USING (side)
GROUP BY side, population
