WITH
earlier AS (SELECT * EXCLUDE (open_days) FROM request_history),
later AS (SELECT * EXCLUDE (open_days) FROM ({{replace_history_tail}})),
differing AS ((FROM earlier EXCEPT FROM later) UNION (FROM later EXCEPT FROM earlier)),
requests AS (
    SELECT
        sr_number, count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
        bool_or(status = 'Completed' AND NOT is_after) AS was_completed,
        bool_or(status = 'Completed' AND is_after) AS is_completed
    FROM (SELECT *, false AS is_after FROM earlier UNION ALL SELECT *, true FROM later)
    GROUP BY ALL
)
SELECT
    sr_number,
    CASE
        WHEN rows_before = 0 THEN 'added'
        WHEN rows_after = 0 THEN 'removed'
        WHEN is_completed AND NOT was_completed THEN 'completed'
        WHEN was_completed AND NOT is_completed THEN 'reopened'
        ELSE 'changed'
    END AS change_kind,
    rows_before, rows_after
FROM requests SEMI JOIN differing USING (sr_number)
