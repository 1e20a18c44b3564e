"""Jobs: each takes a session and a table location and returns a DataFrame."""
