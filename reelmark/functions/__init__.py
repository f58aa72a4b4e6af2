"""Column expressions. All except `catalog.normalize_name` use only built-in Spark functions."""
