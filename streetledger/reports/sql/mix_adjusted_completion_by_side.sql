WITH cases AS (
    SELECT side, max(completion_days) AS d, avg(d) OVER (PARTITION BY sr_type) AS norm FROM ({{history_with_sides}})
    WHERE side IS NOT NULL AND completion_days >= 0
    GROUP BY side, sr_type, sr_number
)
SELECT
    side, count(*) AS case_count, avg(d) AS avg_days, avg(norm) AS expected_days,
    avg_days / nullif(expected_days, 0) AS delay_index
FROM cases
GROUP BY side
