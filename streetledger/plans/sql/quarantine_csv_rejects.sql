WITH faults AS (
    SELECT
        *,
        CASE WHEN sr_number IS NULL THEN 'sr_number' WHEN created_date IS NULL THEN 'created_date' END AS missing,
        {{first_unreadable_column}} AS bad
    FROM ({{request_line_fields}})
)
SELECT
    file_name,
    line_no,
    CASE WHEN field_count <> 19 THEN 'field_count' WHEN missing IS NOT NULL THEN 'missing_value' ELSE 'bad_value' END
        AS reason,
    CASE WHEN field_count = 19 THEN coalesce(missing, bad) END AS column_name,
    line
FROM faults
WHERE field_count <> 19 OR coalesce(missing, bad) IS NOT NULL
