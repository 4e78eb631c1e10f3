"""Monitoring, reporting and analysis of database fleet telemetry on Apache Spark."""
