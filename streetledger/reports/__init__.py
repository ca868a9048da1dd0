"""Reports on demand, completion time, backlog and locations."""
