"""Reusable DataFrame operators: versioning, ranking, skew handling, schema contracts, table
storage and file layout."""
