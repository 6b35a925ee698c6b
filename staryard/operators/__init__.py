"""General operators: dedup, dimensions, calendars, lookups, incremental merge, checks."""
