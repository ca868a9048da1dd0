WITH
facts AS ({{history_on_map}}),
requests AS (SELECT cell_y, cell_x, sr_number, max(completion_days) AS d FROM facts GROUP BY ALL),
leaders AS (
    SELECT cell_y, cell_x, sr_type AS top_type, count(DISTINCT sr_number) AS top_type_count FROM facts
    GROUP BY cell_y, cell_x, sr_type
    QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY top_type_count DESC, sr_type) = 1
)
SELECT cell_y, cell_x, count(*) AS request_count, avg(d) AS avg_days, top_type, top_type_count
FROM requests JOIN leaders USING (cell_y, cell_x)
GROUP BY ALL
