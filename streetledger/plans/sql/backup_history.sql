SELECT * FROM request_history
