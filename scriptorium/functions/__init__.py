"""Column expressions used across the jobs (paths, routes, ids, labels, text)."""
