WITH
runs AS (SELECT range AS run FROM range(TIMESTAMP '2025-11-02 19:00:00', TIMESTAMP '2025-12-29', INTERVAL 7 DAY)),
batches AS (
    SELECT * FROM (SELECT * FROM requests_raw UNION ALL BY NAME SELECT * FROM request_updates)
    JOIN runs ON coalesce(fetched_at <= run, true)
    QUALIFY row_number() OVER (
        PARTITION BY run, sr_number ORDER BY last_modified_date DESC, fetched_at DESC, {{least_row}}
    ) = 1
),
staged AS (
    SELECT *, {{rounded_days}} AS completion_days FROM batches JOIN sr_categories USING (sr_type)
    WHERE status IN ('Open', 'Completed') AND sr_type <> 'Aircraft Noise Complaint'
        AND community_area IS NOT NULL AND coalesce(latitude, longitude) IS NOT NULL
),
facts AS (
    SELECT DISTINCT
        run::DATE AS run_date, date_trunc('month', created_date)::DATE AS month_start, sr_number, completion_days
    FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY run, latitude, longitude, created_date::DATE, sr_category, sr_subcategory, sr_type,
            completion_days IS NULL
        ORDER BY completion_days DESC, sr_number
    ) = 1
),
earlier AS (SELECT run_date + 7 AS run_date, month_start, sr_number FROM facts WHERE facts.run_date < '2025-12-28')
SELECT
    run_date, month_start, count(facts.sr_number) AS request_count, count(completion_days) AS completed_count,
    avg(completion_days) AS avg_days, count(*) - count(earlier.sr_number) AS added_count,
    count(*) - count(facts.sr_number) AS removed_count
FROM facts FULL JOIN earlier USING (run_date, month_start, sr_number)
GROUP BY run_date, month_start
