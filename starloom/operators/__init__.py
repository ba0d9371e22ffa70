"""Relational helpers, skew-safe joins, table loads and data-quality checks."""
