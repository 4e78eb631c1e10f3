"""Health checks that combine several areas of database operations."""
