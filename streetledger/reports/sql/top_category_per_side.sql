WITH
facts AS (SELECT * FROM ({{history_with_sides}}) WHERE side IS NOT NULL AND sr_category IS NOT NULL),
categories AS (
    SELECT side, sr_category, count(DISTINCT sr_number) AS category_requests FROM facts GROUP BY side, sr_category
    QUALIFY row_number() OVER (PARTITION BY side ORDER BY category_requests DESC, sr_category) = 1
),
subcategories AS (
    SELECT side, sr_category, sr_subcategory, count(DISTINCT sr_number) AS n FROM facts
    WHERE sr_subcategory IS NOT NULL
    GROUP BY side, sr_category, sr_subcategory
    QUALIFY row_number() OVER (PARTITION BY side, sr_category ORDER BY n DESC, sr_subcategory) = 1
)
SELECT side, sr_category, category_requests, sr_subcategory, coalesce(n, 0) AS subcategory_requests
FROM categories LEFT JOIN subcategories USING (side, sr_category)
