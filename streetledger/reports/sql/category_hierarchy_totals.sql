SELECT
    0 AS depth, NULL AS sr_category, NULL AS sr_subcategory, NULL AS sr_type, count(*) AS row_count,
    count(DISTINCT sr_number) AS request_count, NULL AS parent_share
FROM request_history
UNION ALL
SELECT 1, sr_category, NULL, NULL, count(*), count(DISTINCT sr_number), count(*) / sum(count(*)) OVER ()
FROM request_history
GROUP BY sr_category
UNION ALL
SELECT
    2, sr_category, sr_subcategory, NULL, count(*), count(DISTINCT sr_number),
    count(*) / sum(count(*)) OVER (PARTITION BY sr_category)
FROM request_history
GROUP BY sr_category, sr_subcategory
UNION ALL
SELECT
    3, sr_category, sr_subcategory, sr_type, count(*), count(DISTINCT sr_number),
    count(*) / sum(count(*)) OVER (PARTITION BY sr_category, sr_subcategory)
FROM request_history
GROUP BY sr_category, sr_subcategory, sr_type
