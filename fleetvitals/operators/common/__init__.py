"""Shared operators that tolerate heavily skewed keys."""
