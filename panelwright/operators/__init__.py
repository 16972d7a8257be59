"""General DataFrame operators over panel tables."""
