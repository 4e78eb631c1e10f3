"""Structured Streaming jobs that incrementally update tables as telemetry files arrive.

Results are independent of micro-batch boundaries and duplicates. Most jobs accept out-of-order rows and,
by default, unbounded lateness. Jobs that need every sample for deduplication or joins therefore store their
rows by hour in tables rather than in the state store. Setting a `late_limit` such as "48 hours" drops rows
that arrive later. The jobs in `final` never update emitted rows and store late data separately instead.
"""
