"""Incremental loads for stored tables. Each can be interrupted at any point and safely rerun."""
