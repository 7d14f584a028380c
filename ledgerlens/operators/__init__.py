"""General operators over entity-by-period tables."""
