WITH
answers AS ({{pages_with_records}}),
good AS (
    SELECT * FROM answers WHERE records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY extract_id, page_offset ORDER BY attempt DESC, page_id DESC) = 1
),
asked AS (
    SELECT
        extract_id, page_offset, coalesce(max(good.page_limit), max(answers.page_limit)) AS step,
        max(len(good.records)) AS size
    FROM answers LEFT JOIN good USING (extract_id, page_offset)
    GROUP BY extract_id, page_offset
),
needed AS (
    SELECT extract_id, unnest(range(0, min(page_offset), arg_min(step, page_offset))) AS page_offset
    FROM asked GROUP BY extract_id
    UNION
    SELECT a.extract_id, unnest(range(a.page_offset, b.page_offset, a.step))
    FROM asked AS a ASOF JOIN asked AS b ON a.extract_id = b.extract_id AND a.page_offset < b.page_offset
    WHERE a.size IS DISTINCT FROM 0
    UNION SELECT extract_id, page_offset FROM answers
    UNION SELECT extract_id, 0 FROM answers
    UNION SELECT extract_id, page_offset + page_limit FROM good WHERE len(records) > 0
)
SELECT
    extract_id, page_offset,
    CASE WHEN count(page_id) = 0 THEN 'never_landed' WHEN count(body) = 0 THEN 'timeout' ELSE 'unreadable' END
        AS reason,
    coalesce(max(attempt), 0) AS last_attempt,
    CASE WHEN last_attempt < 5 THEN (1 << last_attempt) // 2 END AS wait_seconds
FROM needed ANTI JOIN good USING (extract_id, page_offset) LEFT JOIN answers USING (extract_id, page_offset)
GROUP BY extract_id, page_offset
