"""Operators for SQL statements: the cursor cache, stored plans, and snapshot-based workload history."""
