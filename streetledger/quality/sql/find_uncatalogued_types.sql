SELECT
    sr_type, count(*) AS row_count, count(DISTINCT sr_number) AS request_count,
    min(created_date)::DATE AS first_day, max(created_date)::DATE AS last_day,
    (
        SELECT min(c.sr_type) FROM sr_categories AS c WHERE lower(trim(c.sr_type, ' ')) = lower(trim(r.sr_type, ' '))
    ) AS near_match
FROM requests_raw AS r ANTI JOIN sr_categories USING (sr_type)
GROUP BY sr_type
