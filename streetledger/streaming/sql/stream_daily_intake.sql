SELECT created_date AS created_day, side, sr_category, count(DISTINCT sr_number) AS request_count
FROM ({{stage_requests}}) LEFT JOIN area_population USING (area_number)
GROUP BY ALL
