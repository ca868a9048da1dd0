SELECT * REPLACE (CASE WHEN status = 'Open' THEN DATE '2025-11-02' - created_date END AS open_days)
FROM request_history
