WITH
answers AS ({{pages_with_records}}),
counted AS (
    SELECT * FROM answers WHERE records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY extract_id, page_offset ORDER BY attempt DESC, page_id DESC) = 1
),
numbers AS (SELECT extract_id, unnest(records) ->> 'sr_number' AS sr_number FROM counted),
extracts AS (
    SELECT
        extract_id AS id, count(*) AS attempts, count(*) FILTER (body IS NULL) AS timeouts,
        count(*) FILTER (body IS NOT NULL AND records IS NULL) AS unreadable
    FROM answers
    GROUP BY ALL
),
unfollowed AS (
    SELECT a.extract_id FROM counted AS a
    ANTI JOIN counted AS b ON a.extract_id = b.extract_id AND a.page_offset + a.page_limit = b.page_offset
    WHERE len(a.records) > 0
)
SELECT
    id AS extract_id, attempts, timeouts, unreadable,
    (SELECT count(*) FROM counted WHERE extract_id = id) AS page_count,
    (SELECT count(*) FROM numbers WHERE extract_id = id) AS record_count,
    (SELECT count(DISTINCT sr_number) FROM numbers WHERE extract_id = id) AS request_count,
    id IN (SELECT extract_id FROM counted WHERE page_offset = 0)
        AND id IN (SELECT extract_id FROM counted WHERE len(records) = 0)
        AND id NOT IN (SELECT extract_id FROM unfollowed) AS is_complete
FROM extracts
