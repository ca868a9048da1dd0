SELECT
    coalesce(a.sr_type, b.sr_type) AS sr_type,
    date_trunc('month', coalesce(a.created_date, b.created_date))::DATE AS month_start,
    count(*) FILTER (b.sr_number IS NULL) AS live_only,
    count(*) FILTER (a.sr_number IS NULL) AS older_only,
    count(*) FILTER (a.status = b.status) AS matched,
    count(*) FILTER (a.sr_number <> b.sr_number) AS other_request,
    count(*) FILTER (a.status = b.status AND a.closed_date IS DISTINCT FROM b.closed_date) AS other_closed_date
FROM ({{process_recent_requests}}) AS a FULL JOIN ({{full_refresh_requests}}) AS b
    ON a.latitude IS NOT DISTINCT FROM b.latitude
    AND a.longitude IS NOT DISTINCT FROM b.longitude
    AND a.sr_category IS NOT DISTINCT FROM b.sr_category
    AND a.sr_subcategory IS NOT DISTINCT FROM b.sr_subcategory
    AND a.created_date = b.created_date AND a.sr_type = b.sr_type AND a.status = b.status
GROUP BY ALL
