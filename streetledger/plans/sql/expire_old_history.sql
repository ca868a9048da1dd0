SELECT * FROM request_history WHERE created_date BETWEEN DATE '2024-01-01' AND DATE '2026-01-04'
