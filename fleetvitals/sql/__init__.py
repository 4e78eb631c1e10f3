"""SQL interface to a data directory, exposing tables and screens as views and reports as table functions."""
