"""DataFrame-to-DataFrame operators, one package per area of database operations."""
