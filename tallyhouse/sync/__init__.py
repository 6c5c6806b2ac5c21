"""Jobs that sync warehouse tables. Each is safe to rerun after an interruption."""
