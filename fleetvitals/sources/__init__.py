"""Telemetry readers and result writers: schemas, Parquet tables, delimited text and named documents."""
