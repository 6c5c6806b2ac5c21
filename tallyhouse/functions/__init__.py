"""Column expressions: each takes and returns columns, and starts no job."""
