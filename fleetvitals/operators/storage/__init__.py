"""Operators for storage: tablespaces, their underlying files, and disk groups."""
