"""Text corpus preparation for language-model training: filtering, deduplication, scoring and packing.

Operators take and return DataFrames; `queries` binds them to the tables in a data directory. Nothing
else in the library imports this package.
"""
