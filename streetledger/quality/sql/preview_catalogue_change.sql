WITH
revised AS ({{load_category_csv}}),
changes AS (
    SELECT sr_type, true AS is_added FROM (FROM revised EXCEPT FROM sr_categories)
    UNION ALL
    SELECT sr_type, false FROM (FROM sr_categories EXCEPT FROM revised)
)
SELECT
    sr_type,
    CASE
        WHEN NOT EXISTS (FROM sr_categories AS t WHERE t.sr_type = c.sr_type) THEN 'added'
        WHEN NOT EXISTS (FROM revised AS t WHERE t.sr_type = c.sr_type) THEN 'dropped'
        ELSE 'moved'
    END AS change_kind,
    count(*) FILTER (is_added) AS pairs_added, count(*) FILTER (NOT is_added) AS pairs_removed,
    (SELECT count(DISTINCT sr_number) FROM request_history AS t WHERE t.sr_type = c.sr_type) AS history_requests,
    (SELECT count(DISTINCT sr_number) FROM requests_raw AS t WHERE t.sr_type = c.sr_type) AS batch_requests
FROM changes AS c
WHERE sr_type IS NOT NULL
GROUP BY sr_type
