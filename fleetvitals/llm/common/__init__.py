"""Shared utilities for corpus operators: tables, Arrow tasks, word hashing, tokenization and tiled comparison."""
