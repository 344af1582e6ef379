"""Column expressions for epoch time arithmetic, JSON serialization and job log messages."""
