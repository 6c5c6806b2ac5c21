"""General-purpose DataFrame operators that handle data skew by spreading hot keys across tasks."""
