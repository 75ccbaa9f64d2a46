"""Column-level and relation-level helpers used by models and jobs."""
