"""Scheduler jobs and their runs."""
