WITH
facts AS ({{history_with_sides}}),
counts AS (
    SELECT
        *,
        (SELECT count(DISTINCT sr_number) FROM facts WHERE facts.area_number = p.area_number) AS request_count,
        (sum(population) OVER (PARTITION BY side))::BIGINT AS side_population,
        (SELECT count(DISTINCT sr_number) FROM facts WHERE facts.side = p.side) AS side_request_count
    FROM area_population AS p
)
SELECT
    area_number, side, population, request_count, request_count * 10000 / nullif(population, 0) AS per_10000,
    side_population, side_request_count, side_request_count * 10000 / nullif(side_population, 0) AS side_per_10000
FROM counts
