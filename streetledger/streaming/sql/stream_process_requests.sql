{{process_recent_requests}}
